"""Templates for license detection: standard texts and headers, one-line notices and SPDX tags."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX identifier, where one exists."""

    license: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions"""

_ECLIPSE = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at"""

_GNU_DOCUMENTATION = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate("MPL-2.0", _MOZILLA),
    LicenseTemplate("Zlib", _ZLIB),
    LicenseTemplate(
        "BSL-1.0", "Distributed under the Boost Software License, Version 1.0."
    ),
    LicenseTemplate("EPL-2.0", _ECLIPSE),
    LicenseTemplate("GFDL-1.3", _GNU_DOCUMENTATION),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        LicenseTemplate(license_id, template.format(name=name, version=version))
        for license_id, (name, version) in _GNU_LICENSES.items()
        for template in (_GNU_HEADER, "Licensed under the {name}, version {version}.")
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", f"Licensed under {name}")
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {code} {version}", f"a Creative Commons {terms} {version}")
    ),
)

_LICENSE_IDS = tuple(dict.fromkeys(template.license for template in _TEXT_TEMPLATES))

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_IDS
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
)

# Every template must contain one of these keywords. Only the text around a keyword match is scanned.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]e|rights\W+reserved|permission|redistribut|public\W+domain"
)

# Words that identify a license or negate its meaning. Text that differs in any of them is a different license.
DISTINGUISHING_WORDS = frozenset(
    {
        *(
            "mit",
            "apache",
            "mozilla",
            "boost",
            "eclipse",
            "gnu",
            "lesser",
            "affero",
            "cc",
            "cc0",
            "attribution",
        ),
        *(
            "isc",
            "bsd",
            "mpl",
            "zlib",
            "bsl",
            "epl",
            "gfdl",
            "unlicense",
            "gpl",
            "lgpl",
            "agpl",
        ),
        *("nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"),
        *("no", "non", "not", "never"),
    }
)
