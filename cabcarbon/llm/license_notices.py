"""Names and standard wordings of common licences, used to train the licence classifier."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A family's ``names``, substituted into :data:`NOTICE_TEMPLATES`, and standalone ``wordings``."""

    names: tuple[str, ...]
    wordings: tuple[str, ...] = ()


ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD 3-Clause License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "you can redistribute it and/or modify it under the terms of the GNU General Public"
            " License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Lesser General"
            " Public License as published by the Free Software Foundation",
        ),
    ),
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Affero General"
            " Public License as published by the Free Software Foundation",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "CC-BY": LicenseFamily(
        ("CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0 International")
    ),
    "CC-BY-SA": LicenseFamily(
        ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike")
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        )
    ),
    "Public-Domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        ("This is free and unencumbered software released into the public domain",),
    ),
    ALL_RIGHTS_RESERVED: LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Sentence templates with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {} License.",
    "This project is distributed under the terms of the {}, version 3 or later.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
)

# Hard negatives: synthetic names and sentences that only resemble a listed licence.
NEGATIVE_NAMES = (
    "Harbour Community License",
    "Open Lantern Public License, Version 2.0",
    "General Terms of Use",
    "Evaluation Software License 4.0",
    "same terms as the original",
    "End User License Agreement",
)
NEGATIVE_SENTENCES = (
    "She studied at MIT and lost her driving license.",
    "The Apache helicopter landed near the public library.",
    "All seats are reserved, and human rights apply to all.",
    "The general public may use the commons free of charge.",
    "Permission to land is granted provided that the runway is clear.",
    "A gnu is an antelope, and BSD and GNU are operating systems.",
    "The report was published by the foundation in version 2.0 and 3.0.",
    "Send a copy by mail and cc the creative director for attribution.",
    "You can modify the source code of this software in any editor.",
    "Copyright law protects any work that is not in the public domain.",
)
