"""License notice templates by family, and hard negatives that resemble notices."""

# Common phrasings of a license notice, with a placeholder for the license name.
_NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "under the {}",
    "License: {}",
)


def _build_creative_commons_entry(
    code: str, full_name: str
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    names = (
        f"CC {code}",
        f"CC {code} 3.0",
        f"CC {code} 4.0",
        f"Creative Commons {full_name} License",
        f"Creative Commons {full_name} 4.0 International License",
    )
    return names, (f"CC-{code}-4.0",)


# Maps each license family to its human-readable names and SPDX identifiers.
_LICENSE_NAMES = {
    "AGPL": (
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "AGPL",
            "AGPLv3",
        ),
        ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    ),
    "Apache": (
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 license",
        ),
        ("Apache-2.0",),
    ),
    "BSD": (
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
    ),
    "CC-BY": _build_creative_commons_entry("BY", "Attribution"),
    "CC-BY-NC": _build_creative_commons_entry("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _build_creative_commons_entry(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA": _build_creative_commons_entry(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND": _build_creative_commons_entry("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _build_creative_commons_entry("BY-SA", "Attribution-ShareAlike"),
    "GPL": (
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL",
            "GPLv2",
            "GPLv3",
        ),
        ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
    ),
    "ISC": (("ISC License",), ("ISC",)),
    "LGPL": (
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "LGPL",
            "LGPLv3",
        ),
        ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    ),
    "MIT": (("MIT License", "MIT licence", "Expat License"), ("MIT",)),
    "MPL": (
        ("Mozilla Public License", "Mozilla Public License 2.0", "MPL 2.0"),
        ("MPL-2.0",),
    ),
    "public-domain": (
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
    ),
}


def _format_gnu_notice(name: str) -> str:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the GNU {name} as published by the Free Software Foundation"
    )


# Opening sentences of the license texts and their standard headers.
_LICENSE_PASSAGES = {
    "AGPL": (_format_gnu_notice("Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "GPL": (_format_gnu_notice("General Public License"),),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "LGPL": (_format_gnu_notice("Lesser General Public License"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ),
}

# Sentences that share vocabulary with notices but do not grant a license from a known family.
HARD_NEGATIVES = (
    *(
        template.format(name)
        for template in _NOTICE_TEMPLATES
        for name in (
            "Example License",
            "Open Font License 1.1",
            "Eclipse Public License 2.0",
            "contract",
        )
    ),
    "She studied physics at MIT.",
    "The Apache web server, version 2.0, was released in April.",
    "You need a license to drive on public roads.",
    "The general public may use the library free of charge.",
    "All seats are reserved.",
    "All people have the same rights.",
    "The prisoner was released under the terms of the treaty.",
    "The bar is licensed to sell wine.",
    "GNU tools run on BSD systems.",
    "The Mozilla browser has a new version.",
    "Please cc me by mail.",
    "The commons were a creative place to work.",
    "The attribution of this work is disputed.",
    "This domain is not public.",
    "Permission to copy the files was granted.",
    "Version 3.0 follows versions 1.0, 2.0 and 2.1; 4.0 comes later.",
)


def build_templates() -> dict[str, list[str]]:
    """Return all notice variants, keyed by license family."""
    notices_by_family = {
        family: list(passages) for family, passages in _LICENSE_PASSAGES.items()
    }
    for family, (names, spdx_ids) in _LICENSE_NAMES.items():
        notices = notices_by_family.setdefault(family, [])
        notices += [
            template.format(name) for template in _NOTICE_TEMPLATES for name in names
        ]
        notices += [f"SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids]
    return dict(sorted(notices_by_family.items()))
