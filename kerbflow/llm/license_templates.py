"""Templates for license detection: public license texts, standard headers and common one-line notices.

Licenses are named by their SPDX identifiers.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_LICENSE_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("ISC", _ISC),
    ("ISC", "under the ISC License"),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    *((name, _GNU_HEADER.format(*args)) for name, args in _GNU_LICENSES.items()),
    *(
        (name, "the GNU {} Public License, version {}".format(*args))
        for name, args in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-{version}", template)
        for code, title in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for template in (f"CC {code} {version}", f"Creative Commons {title} {version}")
    ),
    ("CC0-1.0", "under CC0 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# (license name, template text) pairs. A license can have several templates.
TEMPLATES = (
    *_LICENSE_TEXTS,
    *((name, f"SPDX-License-Identifier: {name}") for name in dict(_LICENSE_TEXTS)),
)

# Keyword prefilter that matches every template, and long templates every few lines. Valid as a Java or Python regex.
CUE_PATTERN = r"licen[cs]|copyright|rights|warrant|permission|redistribut|commons|public\W+domain|cc0|cc\Wby"

# Words that change what a license allows. A difference in any of them requires manual review.
DECISIVE_WORDS = frozenset(
    """affero commercial except lesser nc nd never no noderivatives non noncommercial not only sa sharealike unless
    without""".split()
)
