"""Maximum inner product search, either exact or using a learned index.

Queries and candidates share the schema (``vec_id``, ``embedding``). Rows with a null id, a null
embedding, or a null or non-finite component are ignored. Shorter vectors are zero-padded.
Candidates with the query's own id are excluded. Duplicate rows are queried and returned once each.
"""

from talkmill.llm.search.exact import exact_top_k
from talkmill.llm.search.learned import LearnedIndex, build_index

__all__ = ["LearnedIndex", "build_index", "exact_top_k"]
