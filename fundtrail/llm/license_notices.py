"""Standard text of common license notices, paired with their SPDX identifiers."""

from collections.abc import Iterator

# Keywords that identify a license or distinguish it from related variants.
QUALIFIERS = frozenset(
    """0bsd affero agpl apache bsd cc cc0 gnu gpl isc later lesser lgpl library mit mozilla mpl nc nd noderivatives
    noderivs noncommercial sa sharealike unlicense zlib""".split()
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software."""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
    EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
    ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
    OTHER DEALINGS IN THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the
    following acknowledgement: This product includes software developed by the copyright holder."""
_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} Public License as published by the Free Software Foundation, {versions}."""

# (SPDX identifier, name used in the notice, version) for each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
# Creative Commons license codes mapped to full names, and versions mapped to editions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for identifier, name, version in _GNU_LICENSES:
        short_notice = f"This work is licensed under the GNU {name} Public License, version {version}"
        or_later = f"either version {version} of the License, or (at your option) any later version"
        yield f"{identifier}-only", f"SPDX-License-Identifier: {identifier}"
        yield f"{identifier}-only", f"{short_notice}."
        yield f"{identifier}-or-later", f"{short_notice} or later."
        for work_type in ("program", "library"):
            yield f"{identifier}-only", _GNU_HEADER.format(
                work=work_type, name=name, versions=f"version {version}"
            )
            yield f"{identifier}-or-later", _GNU_HEADER.format(
                work=work_type, name=name, versions=or_later
            )


def _cc_notices() -> Iterator[tuple[str, str]]:
    for code, name in _CC_LICENSES.items():
        for version, edition in _CC_EDITIONS.items():
            title = f"{name if version == '4.0' else name.replace('Derivatives', 'Derivs')} {version} {edition}"
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title} License."


_TEXT_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_WARRANTY}"),
    *(
        (f"Apache-{version}", f"Licensed under the Apache License, Version {version}.")
        for version in (1.0, 1.1, 2.0)
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    *_gnu_notices(),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NO_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{_BSD} {_BSD_ADVERTISING} {_BSD_NO_ENDORSEMENT}"),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_cc_notices(),
)
_SPDX_IDENTIFIERS = [*dict(_TEXT_NOTICES), "0BSD", "CC0-1.0", "MIT-0", "Zlib"]

NOTICES = (
    *_TEXT_NOTICES,
    *(
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _SPDX_IDENTIFIERS
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
