"""Notices and short texts of common licences, in their published wording."""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "reserved",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NON_COMMERCIAL, RESERVED = LICENSE_CATEGORIES


class LicenseTemplate(NamedTuple):
    """One text variant of a licence, named by its SPDX identifier where available."""

    license: str
    terms: str
    text: str


MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""
UNLICENSE_TEXT = (
    "This is free and unencumbered software released into the public domain."
)
GNU_NOTICE = "Licensed under the GNU {name} License, version {version}."
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
GNU_LICENSES = {
    "GPL-2.0": {"name": "General Public", "version": "2"},
    "GPL-3.0": {"name": "General Public", "version": "3"},
    "LGPL-2.1": {"name": "Lesser General Public", "version": "2.1"},
    "LGPL-3.0": {"name": "Lesser General Public", "version": "3"},
    "AGPL-3.0": {"name": "Affero General Public", "version": "3"},
}
CREATIVE_COMMONS_NOTICES = (
    "Licensed under CC {code} 4.0.",
    "Licensed under a Creative Commons {name} 4.0 International License.",
)
CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESERVED),
    ("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESERVED),
)

TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, MIT_TEXT),
    LicenseTemplate("MIT", PERMISSIVE, "Released under the MIT License."),
    LicenseTemplate("MIT", PERMISSIVE, "Licensed under the MIT License."),
    LicenseTemplate("ISC", PERMISSIVE, ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE),
    LicenseTemplate("Apache-2.0", PERMISSIVE, APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", PERMISSIVE, "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, MOZILLA_HEADER),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, UNLICENSE_TEXT),
    LicenseTemplate("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    LicenseTemplate("All-Rights-Reserved", RESERVED, "All rights reserved."),
    *(
        LicenseTemplate(spdx_id, COPYLEFT, notice.format(**details))
        for spdx_id, details in GNU_LICENSES.items()
        for notice in (GNU_NOTICE, GNU_HEADER)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", terms, notice.format(code=code, name=name))
        for code, name, terms in CREATIVE_COMMONS_LICENSES
        for notice in CREATIVE_COMMONS_NOTICES
    ),
)
