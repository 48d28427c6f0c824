"""Texts of widely used licences, and the one-line notices by which files name a licence.

Short licences stand here; long ones are files of the folder licence_files, named by SPDX identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# SPDX identifier -> full texts, with and without their title line.
LICENCES = {
    "MIT": [_MIT_GRANT, "MIT License\n\n" + _MIT_GRANT, "The MIT License (MIT)\n\n" + _MIT_GRANT],
    "ISC": [
        title + "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_DISCLAIMER
        for title in ("", "ISC License\n\n")
    ],
    "0BSD": [
        title + "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _ISC_DISCLAIMER
        for title in ("", "BSD Zero Clause License\n\n")
    ],
    "BSD-2-Clause": [title + _BSD_TERMS + _BSD_DISCLAIMER for title in ("", "BSD 2-Clause License\n\n")],
    "BSD-3-Clause": [title + _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER for title in ("", "BSD 3-Clause License\n\n")],
}

_END = "END OF TERMS AND CONDITIONS"
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
# Passages that differ between editions of a licence, each as a pattern and its other wordings. The
# Free Software Foundation has moved, and its newest copies give no postal address.
_EDITIONS = [
    (r"write to the Free\s+Software\s+Foundation,\s+Inc\.,\s+" + _ADDRESS, ["see <https://www.gnu.org/licenses/>"]),
    (
        _ADDRESS,
        [
            "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
            "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
            "675 Mass Ave, Cambridge, MA 02139, USA",
            "<https://fsf.org/>",
            "",
        ],
    ),
    ("Ty Coon", ["Moe Ghoul"]),
    ("licenses/why-not-lgpl", ["philosophy/why-not-lgpl"]),
    (r"\[yyyy\] \[name of copyright owner\]", ["{yyyy} {name of copyright owner}"]),
]


def _copies(text: str) -> list[str]:
    """The text as it is passed on: of each edition, with and without advice on how to apply it."""
    terms, end, _ = text.partition(_END)
    copies = [text, terms + end, terms]
    for pattern, wordings in _EDITIONS:
        copies += [re.sub(pattern, wording, copy) for copy in copies for wording in wordings]
        copies = list(dict.fromkeys(copies))
    return copies


for _file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda f: f.name):
    _texts = LICENCES.setdefault(_file.name.removesuffix(".txt"), [])
    _texts += _copies(_file.read_text(encoding="utf-8"))

# Identifier without version -> names, versions.
_VERSIONED = {
    "Apache": (["Apache License", "Apache"], ["1.1", "2.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "GFDL": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.1", "1.2", "1.3"]),
}
_GNU = {"GPL": "program", "LGPL": "library", "AGPL": "program"}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_UNVERSIONED = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "Artistic-1.0-Perl": ["Artistic License 1.0 (Perl)"],
}
_SUBJECTS = ["", "This work is ", "This software is ", "This program is "]
_VERBS = ["Licensed under ", "Released under ", "Distributed under "]
_ARTICLES = ["", "the ", "a ", "the terms of the "]


def _names() -> Iterator[tuple[str, str]]:
    """(SPDX identifier, a name that a notice may give the licence)."""
    for licence, names in _UNVERSIONED.items():
        yield from ((licence, name) for name in names)
    for family, (names, versions) in _VERSIONED.items():
        for version, name in product(versions, names):
            for number, before in product({version, version.removesuffix(".0")}, [", version ", " v", " v. ", "v", " "]):
                yield f"{family}-{version}", f"{name}{before}{number}"
                if family in (*_GNU, "GFDL"):
                    yield f"{family}-{version}-or-later", f"{name}{before}{number} or later"
                    yield f"{family}-{version}-or-later", f"{name}{before}{number} or any later version"
    for (short, name), version in product(_CREATIVE_COMMONS.items(), ["1.0", "2.0", "2.5", "3.0", "4.0"]):
        port = {"3.0": " Unported", "4.0": " International"}.get(version, " Generic")
        for title, end in product([f"CC {short} {version}", f"Creative Commons {name} {version}", f"Creative Commons {name} {version}{port}"], ["", " License"]):
            yield f"CC-{short}-{version}", title + end


def _notices() -> dict[str, list[str]]:
    found: dict[str, set[str]] = {}
    for licence, name in _names():
        own = found.setdefault(licence, {f"SPDX-License-Identifier: {licence}"})
        own.update(map("".join, product(_SUBJECTS, _VERBS, _ARTICLES, [name])))
    for family in (*_GNU, "GFDL"):
        for version in _VERSIONED[family][1]:
            found[f"{family}-{version}"].add(f"SPDX-License-Identifier: {family}-{version}-only")
    for family, kind in _GNU.items():
        names, versions = _VERSIONED[family]
        for name, version in product(names[:2], versions):
            number = version.removesuffix(".0")
            start = f"This {kind} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
            found[f"{family}-{version}"] |= {f"{start}; version {number}.", f"{start}, version {number}.", f"{start}; version {number} of the License."}
            found[f"{family}-{version}-or-later"].add(f"{start}; either version {number} of the License, or (at your option) any later version.")
    apache = 'Licensed under the Apache License, Version 2.0 (the "License");'
    found["Apache-2.0"] |= {apache, f"{apache} you may not use this file except in compliance with the License."}
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    obtain = "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    found["MPL-2.0"] |= {mozilla, f"{mozilla} {obtain}"}
    return {licence: sorted(texts) for licence, texts in found.items()}


# SPDX identifier -> notices.
NOTICES = _notices()
