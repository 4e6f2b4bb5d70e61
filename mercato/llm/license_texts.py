"""Licence texts, file headers and notices to search for, by SPDX identifier and kind.

A string is a text that may be altered a little. A tuple lists short wordings, which must occur
word for word, as a single word there decides the licence. The text of a GNU licence doesn't say
whether later versions may be chosen; it stands under the identifier that ends in ``-only``.
"""

from itertools import product
from pkgutil import get_data

#: Texts that lie in ``legal/``.
FILES = ("AGPL-3.0-only", "Apache-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only",
         "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0", "OFL-1.1", "Unlicense")

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the copyright holder."""
_BSD_NAMES = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

TEMPLATES = {
    ("MIT", "text"): """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ("ISC", "text"): """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.""",
    ("Apache-2.0", "header"): """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    ("MPL-2.0", "header"): """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ("BSD-2-Clause", "text"): _BSD_START + _BSD_END,
    ("BSD-3-Clause", "text"): _BSD_START + " 3." + _BSD_NAMES + _BSD_END,
    ("BSD-4-Clause", "text"): _BSD_START + _BSD_ADVERTISING + " 4." + _BSD_NAMES + _BSD_END,
    **{(name, "text"): get_data(__package__, f"legal/{name}.txt").decode() for name in FILES},
}
_MIT, _ISC = TEMPLATES["MIT", "text"], TEMPLATES["ISC", "text"]
TEMPLATES["MIT-0", "text"] = _MIT[:_MIT.index(", subject to")] + "." + _MIT[_MIT.index("\nTHE SOFTWARE IS"):]
TEMPLATES["0BSD", "text"] = _ISC[:_ISC.index(", provided that")] + "." + _ISC[_ISC.index("\nTHE SOFTWARE IS"):]

#: What tells similar texts apart: a passage must hold the same of these phrases as the template.
TELLING = (
    "Affero General Public License", "Lesser General Public License", "Library General Public License", "any later version",
    *(f"{start} version {v}" for start in ("either", "Foundation", "Foundation;") for v in ("1", "2", "2.1", "3")),
    "Remote Network Interaction", "NonCommercial", "ShareAlike", "endorse or promote", "All advertising materials",
    "provided that the above copyright notice", "shall be included in all copies", "Apache License, Version 2.0", "Public License, v. 2.0")

#: Names by identifier, as notices have them.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License", "MIT"], "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD License"],
    "Unlicense": ["Unlicense"], "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons Zero v1.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "Open Font License 1.1", "OFL 1.1"],
    **{f"MPL-{v}": [f"{name}{sep}{v}" for name in ("Mozilla Public License", "MPL") for sep in (" ", " version ", " v. ", " v")] for v in ("1.1", "2.0")},
}
LINKS = {"CC0-1.0": ("creativecommons.org/publicdomain/zero/1.0",), "Apache-2.0": ("apache.org/licenses/LICENSE-2.0",),
         "MPL-2.0": ("mozilla.org/MPL/2.0",), "MIT": ("opensource.org/licenses/MIT",), "ISC": ("opensource.org/licenses/ISC",),
         "BSD-2-Clause": ("opensource.org/licenses/BSD-2-Clause",), "BSD-3-Clause": ("opensource.org/licenses/BSD-3-Clause",)}

for _parts, _v in product(("", "SA", "NC", "ND", "NC-SA", "NC-ND"), ("1.0", "2.0", "2.5", "3.0", "4.0")):
    _code = "-".join(["BY", *filter(None, [_parts])])
    _long = [_code.replace("BY", "Attribution").replace("NC", nc).replace("SA", sa).replace("ND", nd) for nc, sa, nd in (
        ("NonCommercial", "ShareAlike", "NoDerivatives"), ("Non-Commercial", "Share-Alike", "No-Derivatives"), ("NonCommercial", "ShareAlike", "NoDerivs"))]
    NAMES[f"CC-{_code}-{_v}"] = [f"CC {_code} {_v}", f"Creative Commons {_code} {_v}"] + [
        f"Creative Commons {name}{end}" for name in dict.fromkeys(_long) for end in (f" {_v}", f" License {_v}", f" License, version {_v}")]
    LINKS[f"CC-{_code}-{_v}"] = (f"creativecommons.org/licenses/{_code.lower()}/{_v}",)

for _short, _kind, _v in (("GPL", "", "1"), ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1"),
                          ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")):
    _id, _full = f"{_short}-{_v if '.' in _v else _v + '.0'}", f"{_kind}General Public License"
    _names = [f"{name}{sep}{_v}" for name in (f"GNU {_full}", _full, f"GNU {_full} ({_short})", f"GNU {_short}", _short)
              for sep in (" ", " version ", " v")] + [f"{_short}v{_v}", f"GNU {_short}v{_v}", f"version {_v} of the GNU {_full}"]
    _later = ("or later", "or any later version", "or (at your option) any later version", "or newer")
    NAMES[f"{_id}-only"] = _names
    # The version may be given as 3 or 3.0.
    NAMES[f"{_id}-or-later"] = [f"{n}{zero} {later}" for n in _names for zero in ("", ".0") for later in _later]
    _start = f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{_full} as published by the Free Software Foundation"""
    _end = f"""This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {_full} for more details."""
    TEMPLATES[f"{_id}-only", "header"] = f"{_start}, version {_v} of the License. {_end}"
    TEMPLATES[f"{_id}-or-later", "header"] = f"{_start}, either version {_v} of the License, or (at your option) any later version. {_end}"

_STARTS = [f"{verb} under {article}" for verb in ("This work is licensed", "licensed", "released", "distributed", "available", "")
           for article in ("", "the ", "a ", "an ", "the terms of the ")]
for _id, _names in NAMES.items():
    TEMPLATES[_id, "notice"] = tuple(start + name for start in _STARTS for name in _names)
    TEMPLATES[_id, "tag"] = tuple(f"SPDX-License-Identifier: {name}" for name in dict.fromkeys((_id, _id.removesuffix("-only"))))
for _id, _links in LINKS.items():
    TEMPLATES[_id, "link"] = _links
