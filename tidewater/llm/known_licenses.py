"""Texts of common licences, and the short notices with which documents name a licence.

Long texts are files in the folder ``licenses``, named by licence identifier.
"""

from __future__ import annotations

import re
from importlib.resources import files

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENSE_TEXTS = {
    "MIT": [_MIT_GRANT, "MIT License\n" + _MIT_GRANT, "The MIT License (MIT)\n" + _MIT_GRANT],
    "ISC": [
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}",
        f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}",
    ],
    "0BSD": [f"{_ISC_GRANT}.\n{_ISC_WARRANTY}", f"BSD Zero Clause License\n{_ISC_GRANT}.\n{_ISC_WARRANTY}"],
    "BSD-2-Clause": [f"{_BSD_START}\n{_BSD_WARRANTY}", f"BSD 2-Clause License\n{_BSD_START}\n{_BSD_WARRANTY}"],
    "BSD-3-Clause": [
        f"{_BSD_START}\n{_BSD_NAMES}\n{_BSD_WARRANTY}",
        f"BSD 3-Clause License\n{_BSD_START}\n{_BSD_NAMES}\n{_BSD_WARRANTY}",
    ],
}

# Names under which notices mention a licence.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
NOTICES = ["Licensed under {}", "Released under {}", "This work is licensed under {}", "This software is released under {}"]

# Standard headers of source files: the line, or two lines in a row, that names the licence.
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "The ASF licenses this file to You under the Apache License, Version 2.0",
        "to you under the Apache License, Version 2.0 (the",
    ],
    "LGPL-2.1": [
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "License, v. 2.0. If a copy of the MPL was not distributed with this",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_GNU_TERMS = "it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or"
GNU_HEADERS = [_GNU_TERMS] + [
    f"This {work} is free software: you can redistribute it and/or modify {_GNU_TERMS} (at your option) any later version."
    for work in ("program", "library")
]
# The publisher's address in older texts has changed, and newer ones have none.
_ADDRESS = re.compile(r"51 Franklin St(reet)?, Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA")
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", ""]
_END = "END OF TERMS AND CONDITIONS"


def long_texts() -> list[tuple[str, str]]:
    """The licences of the folder ``licenses``, each with and without its appendix, and with the addresses in use."""
    texts = set()
    for file in files(__package__).joinpath("licenses").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8")
            terms, end, _ = text.partition(_END)
            for form in (text, terms, terms + end):
                for address in _ADDRESSES:
                    moved = _ADDRESS.sub(address, form)
                    texts |= {(file.name.removesuffix(".txt"), t) for t in (form, moved, moved.replace("https://", "http://"), moved.replace("http://", "https://"))}
    return sorted(texts)


def known_texts() -> list[tuple[str, str]]:
    """Pairs of licence identifier and text."""
    long = long_texts()
    texts = long + [(name, text) for name, texts in LICENSE_TEXTS.items() for text in texts]
    texts += [(name, line) for name, lines in HEADERS.items() for line in lines]
    texts += [(name, header.format(*words)) for name, words in GNU_LICENSES.items() for header in GNU_HEADERS]
    names = [(name, n) for name, names in LICENSE_NAMES.items() for n in names]
    identifiers = {**LICENSE_TEXTS, **LICENSE_NAMES, **dict(long)}
    tags = [(name, f"SPDX-License-Identifier: {name}{end}") for name in identifiers for end in ("", "-only", "-or-later")]
    return texts + tags + [(name, notice.format(n)) for name, n in names for notice in NOTICES]
