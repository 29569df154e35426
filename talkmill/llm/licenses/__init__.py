"""Detect license texts and notices in documents, including reworded or reflowed variants."""

from talkmill.llm.licenses.scan import scan_licenses
from talkmill.llm.licenses.templates import TEMPLATES, Template

__all__ = ["TEMPLATES", "Template", "scan_licenses"]
