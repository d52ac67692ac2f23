"""Text templates for common public licenses and license notices, by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license text or notice.

    `required` lists the words of `text` that a match must contain, most distinctive first.
    They prevent a short notice from matching one that differs only in name or version.
    """

    license: str
    family: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_3 = f"""{_BSD_2}
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_APACHE_NOTICE = "Licensed under the Apache License, Version 2.0"
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {kind} General Public License as published by the Free Software Foundation, either version
{version} of the License
"""
_GNU_NOTICE = "Licensed under the GNU {kind} General Public License, version {version}"
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# SPDX identifier, variant name and version.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Abbreviation, full name and family.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

TEMPLATES = (
    Template("MIT", "permissive", _MIT),
    Template("MIT", "permissive", "Released under the MIT License", "MIT License"),
    Template("ISC", "permissive", _ISC),
    Template("ISC", "permissive", "Released under the ISC License", "ISC License"),
    Template("BSD-2-Clause", "permissive", _BSD_2),
    Template(
        "BSD-2-Clause", "permissive", "Released under the BSD 2-Clause License", "BSD 2"
    ),
    Template("BSD-3-Clause", "permissive", _BSD_3),
    Template(
        "BSD-3-Clause", "permissive", "Released under the BSD 3-Clause License", "BSD 3"
    ),
    Template("Apache-2.0", "permissive", _APACHE_HEADER, "Apache 2"),
    Template("Apache-2.0", "permissive", _APACHE_NOTICE, "Apache 2"),
    Template("MPL-2.0", "copyleft", _MOZILLA_HEADER, "Mozilla 2"),
    Template(
        "MPL-2.0",
        "copyleft",
        "Licensed under the Mozilla Public License 2.0",
        "Mozilla 2",
    ),
    *(
        Template(
            spdx_id,
            "copyleft",
            text.format(kind=variant, version=version),
            f"GNU {variant} {version}",
        )
        for spdx_id, variant, version in _GNU_LICENSES
        for text in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        Template(
            f"CC-{abbreviation}-{version}", family, f"Licensed under {title}", title
        )
        for abbreviation, full_name, family in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for title in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {full_name} {version}",
        )
    ),
    Template("CC0-1.0", "public-domain", "Released under CC0 1.0", "CC0"),
    Template("Unlicense", "public-domain", _UNLICENSE, "unencumbered"),
    Template(
        "All-Rights-Reserved",
        "restricted",
        "All rights reserved",
        "reserved rights all",
    ),
)
