"""Templates for common license texts and notices, labeled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple

MARKED_NAME_PATTERN = r"(?s)\[\[(.*?)\]\]"


class LicenseTemplate(NamedTuple):
    """A license identifier and one variant of its text.

    In a short template, ``[[`` and ``]]`` enclose the license name. Without these markers, the name
    is taken to be the words that the text shares with the identifier.
    """

    license: str
    text: str


# Full texts of short licenses, and standard notices for long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

BSD_2_CLAUSE = _BSD_TEMPLATE.format(third_clause="")
BSD_3_CLAUSE = _BSD_TEMPLATE.format(third_clause=_NO_ENDORSEMENT_CLAUSE)

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

UNLICENSE_NOTICE = (
    "This is [[free and unencumbered software]] released into the public domain."
)

# Prefixes and license names used to generate one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_LICENSE_NAMES = {
    "Apache-2.0": "the [[Apache License, Version 2.0]]",
    "BSD-2-Clause": "the [[BSD 2-Clause]] License",
    "BSD-3-Clause": "the [[BSD 3-Clause]] License",
    "CC0-1.0": "[[CC0 1.0]]",
    "ISC": "the [[ISC License]]",
    "MIT": "the [[MIT License]]",
    "MPL-2.0": "the [[Mozilla Public License 2.0]]",
}
_GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", "3"),
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
)
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def build_common_templates() -> list[LicenseTemplate]:
    """Return the full texts, standard notices, one-line notices and SPDX tags of common licenses."""
    texts = [
        ("Apache-2.0", APACHE_NOTICE),
        ("BSD-2-Clause", BSD_2_CLAUSE),
        ("BSD-3-Clause", BSD_3_CLAUSE),
        ("ISC", ISC),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        ("MIT", MIT),
        ("MPL-2.0", MOZILLA_NOTICE),
        ("Unlicense", UNLICENSE_NOTICE),
    ]
    names = dict(_LICENSE_NAMES)
    for family, name, version in _GNU_LICENSES:
        identifier = f"{family}-{float(version)}"
        names[identifier] = f"the [[{name}, version {version}]]"
        texts.append((identifier, GNU_NOTICE.format(name=name, version=version)))
    for terms, name in _CREATIVE_COMMONS_LICENSES.items():
        identifier = f"CC-{terms}-4.0"
        names[identifier] = f"[[CC {terms} 4.0]]"
        full_name = f"a [[Creative Commons {name} 4.0]] International License"
        texts.append((identifier, f"{_NOTICE_PREFIXES[-1]} {full_name}"))
    for identifier, name in names.items():
        texts += [(identifier, f"{prefix} {name}") for prefix in _NOTICE_PREFIXES]
        texts.append((identifier, f"SPDX-License-Identifier: {identifier}"))
    return [LicenseTemplate(*pair) for pair in texts]
