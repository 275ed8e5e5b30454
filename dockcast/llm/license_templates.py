"""Default license texts and notices for license scanning, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. Words in braces distinguish it from similar templates and are required for a match."""

    license: str
    text: str


_MIT = """
{Permission} is hereby granted, free of charge, to any person obtaining a copy of this software and associated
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
{Permission} to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD_CONDITIONS = """
{Redistribution} and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = """
Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and {unencumbered} software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the %(name)s as published
by the Free Software Foundation, either version {%(version)s} of the License, or (at your option) any later version.
"""

# (SPDX identifier, name, version)
_GNU_LICENSES = [
    ("GPL-2.0", "{GNU} General Public License", "2"),
    ("GPL-3.0", "{GNU} General Public License", "3"),
    ("LGPL-2.1", "{GNU Lesser} General Public License", "2.1"),
    ("LGPL-3.0", "{GNU Lesser} General Public License", "3"),
    ("AGPL-3.0", "{GNU Affero} General Public License", "3"),
]

# Creative Commons license elements by abbreviation, their valid combinations, and the widely used versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]


def _gnu_templates():
    for identifier, name, version in _GNU_LICENSES:
        yield LicenseTemplate(
            identifier, _GNU_HEADER % {"name": name, "version": version}
        )
        yield LicenseTemplate(
            identifier, "Licensed under the %s, version {%s}" % (name, version)
        )


def _creative_commons_templates():
    for elements in _CC_LICENSES:
        for version in _CC_VERSIONS:
            name = "-".join(_CC_ELEMENTS[element] for element in elements.split("-"))
            name = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            identifier = f"CC-{elements}-{version}"
            yield LicenseTemplate(
                identifier, "Licensed under {CC %s %s}" % (elements, version)
            )
            yield LicenseTemplate(
                identifier,
                "Licensed under a Creative {Commons %s %s} License" % (name, version),
            )


DEFAULT_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released {under} the {MIT License}"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("ISC", "Released {under} the {ISC License}"),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate("BSD-2-Clause", "Released under the {BSD 2-Clause} License"),
    LicenseTemplate(
        "BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER
    ),
    LicenseTemplate("BSD-3-Clause", "Released under the {BSD 3-Clause} License"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    LicenseTemplate(
        "MPL-2.0", "Licensed under the {Mozilla} Public License, Version {2.0}"
    ),
    *_gnu_templates(),
    *_creative_commons_templates(),
    LicenseTemplate("CC0-1.0", "This work is marked with {CC0} 1.0 Universal"),
    LicenseTemplate("CC0-1.0", "{under CC0}"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
)
