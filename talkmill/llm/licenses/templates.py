"""Templates for common licenses: full texts, opening paragraphs and short notices."""

from typing import NamedTuple

from talkmill.llm.licenses import bodies


class Template(NamedTuple):
    """One text variant of a `license`. Words in braces in `text` are required for a match."""

    license: str
    category: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
# Ordered from least to most restrictive.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to {endorse} or promote products derived from this software without specific prior
written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v.
{2}.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_UNLICENSE_END = """In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the %s as
published by the Free Software Foundation, either version {%s} of the License"""

# The GNU licenses: short name, full name and versions.
_GNU_FAMILY = [
    ("GPL", "GNU {General} Public License", ("2", "3")),
    ("LGPL", "GNU {Lesser} General Public License", ("2.1", "3")),
    ("AGPL", "GNU {Affero} General Public License", ("3",)),
]
# The Creative Commons licenses: code, name and category.
_CC_FAMILY = [
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
]


def _build_templates(spdx_id: str, category: str, *texts: str) -> list[Template]:
    """Build a template for each text, plus one for the license's SPDX identifier tag."""
    spdx_tag = f"SPDX-License-Identifier: {{{spdx_id}}}"
    return [Template(spdx_id, category, text) for text in (*texts, spdx_tag)]


def _build_gnu_templates(
    short_name: str, full_name: str, version: str
) -> list[Template]:
    notices = (
        f"under the {full_name}, version {{{version}}}",
        f"under the {{{short_name}v{version}}}",
    )
    return _build_templates(
        f"{short_name}-{float(version)}",
        COPYLEFT,
        _GNU % (full_name, version),
        *notices,
    )


def _build_cc_templates(
    code: str, name: str, category: str, version: str
) -> list[Template]:
    notices = f"{{CC {code} {version}}}", f"Creative {{Commons {name} {version}}}"
    return _build_templates(f"CC-{code}-{version}", category, *notices)


_TEMPLATE_GROUPS = [
    _build_templates("MIT", PERMISSIVE, _MIT, "licensed under the {MIT} license"),
    _build_templates("ISC", PERMISSIVE, _ISC, "licensed under the {ISC} license"),
    _build_templates(
        "BSD-2-Clause", PERMISSIVE, _BSD_2, "under the {BSD 2}-Clause license"
    ),
    _build_templates(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_2} {_BSD_THIRD_CLAUSE}",
        "under the {BSD 3}-Clause license",
    ),
    _build_templates(
        "Apache-2.0", PERMISSIVE, _APACHE, "under the {Apache} License, Version {2}.0"
    ),
    _build_templates(
        "MPL-2.0", COPYLEFT, _MOZILLA, "under the {Mozilla} Public License {2}.0"
    ),
    _build_templates("Unlicense", PERMISSIVE, _UNLICENSE),
    _build_templates("CC0-1.0", PERMISSIVE, "{CC0 1.0}"),
    *(
        _build_gnu_templates(short, name, v)
        for short, name, versions in _GNU_FAMILY
        for v in versions
    ),
    *(
        _build_cc_templates(*variant, v)
        for variant in _CC_FAMILY
        for v in ("3.0", "4.0")
    ),
    [Template("All-Rights-Reserved", RESTRICTED, "All rights reserved")],
    [
        Template("MIT", PERMISSIVE, f"{_MIT} {_MIT_DISCLAIMER}"),
        Template("ISC", PERMISSIVE, f"{_ISC} {_ISC_DISCLAIMER}"),
        Template("BSD-2-Clause", PERMISSIVE, f"{_BSD_2} {_BSD_DISCLAIMER}"),
        Template(
            "BSD-3-Clause",
            PERMISSIVE,
            f"{_BSD_2} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        ),
        Template("Unlicense", PERMISSIVE, f"{_UNLICENSE} {_UNLICENSE_END}"),
        Template("Apache-2.0", PERMISSIVE, bodies.APACHE_2),
        Template("CC0-1.0", PERMISSIVE, bodies.CC0_1),
        Template("MPL-2.0", COPYLEFT, bodies.MPL_2),
        Template("GPL-2.0", COPYLEFT, bodies.GPL_2),
        Template("GPL-3.0", COPYLEFT, bodies.GPL_3),
        Template("LGPL-2.1", COPYLEFT, bodies.LGPL_2_1),
        Template("LGPL-3.0", COPYLEFT, bodies.LGPL_3),
    ],
]
TEMPLATES = tuple(template for group in _TEMPLATE_GROUPS for template in group)
