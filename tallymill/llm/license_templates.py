"""Published texts and short notices of common licenses, with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a ``license``. A match needs all ``key_words``, which distinguish it from similar licenses."""

    license: str
    text: str
    key_words: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_2_CLAUSE = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

TEMPLATES = (
    LicenseTemplate("MIT", _MIT, "sublicense"),
    LicenseTemplate("MIT", "Released under the MIT License", "MIT License"),
    LicenseTemplate("ISC", _ISC, "fee appear"),
    LicenseTemplate("BSD-2-Clause", _BSD_2_CLAUSE, "binary"),
    LicenseTemplate(
        "BSD-3-Clause", _BSD_2_CLAUSE + _BSD_THIRD_CLAUSE, "binary endorse"
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache 2"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2"),
    *(
        LicenseTemplate(
            spdx_id,
            template_text.format(name=name, version=version),
            f"GNU {name} {version}",
        )
        for spdx_id, name, version in _GNU_LICENSES
        for template_text in (
            _GNU_HEADER,
            "licensed under the GNU {name} Public License, version {version}",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0", f"CC {terms} 4"
        )
        for terms in _CC_TERMS
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
