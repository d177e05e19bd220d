"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Notice text for a ``license``. Licenses in the same ``family`` differ by only a few words."""

    license: str
    family: str
    text: str


# Common license names, keyed by family and SPDX identifier.
_LICENSE_NAMES = {
    "Apache": {
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"]
    },
    "BSD": {f"BSD-{n}-Clause": [f"the BSD {n}-Clause License"] for n in (2, 3)},
    "CC": {
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"a Creative Commons {terms} 4.0 International License",
        ]
        for code, terms in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    "GNU": {
        "GPL-2.0": ["the GNU General Public License, version 2"],
        "GPL-3.0": ["the GNU General Public License, version 3"],
        "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
        "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
        "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    },
    "MIT": {"MIT": ["the MIT License"]},
    "MPL": {"MPL-2.0": ["the Mozilla Public License 2.0"]},
}

# Standard notice text that each license asks authors to include in a work.
_LICENSE_HEADERS = [
    LicenseTemplate(
        "Apache-2.0",
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "BSD",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission.",
    ),
    *(
        LicenseTemplate(
            spdx_id,
            "GNU",
            f"you can redistribute it and/or modify it under the terms of {title} as published by"
            f" the Free Software Foundation, either {version} of the License",
        )
        for spdx_id, names in _LICENSE_NAMES["GNU"].items()
        for title, version in (name.split(", ") for name in names)
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("All-Rights-Reserved", "Proprietary", "All rights reserved."),
]

NOTICE_TEMPLATES = (
    *_LICENSE_HEADERS,
    *(
        LicenseTemplate(spdx_id, family, text)
        for family, licenses in _LICENSE_NAMES.items()
        for spdx_id, names in licenses.items()
        for text in [
            f"SPDX-License-Identifier: {spdx_id}",
            *(f"under {name}" for name in names),
        ]
    ),
)
