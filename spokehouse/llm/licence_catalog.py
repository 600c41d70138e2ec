"""Catalog of supported licence families, with their aliases and excerpts from their public texts and notices."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    names: tuple[str, ...]
    passages: tuple[str, ...]


def _gnu_family(variant: str, acronym: str) -> LicenceFamily:
    name = f"GNU {variant} Public License"
    notice = f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software"
    aliases = (f"{acronym}{version}" for version in ("", "v2", "v3", "-2.0", "-3.0"))
    return LicenceFamily(
        (name, f"{name}, version 3", f"GNU {acronym}", *aliases),
        (f"{notice} Foundation",),
    )


def _creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    templates = (
        "CC {0}",
        "CC {0} 4.0",
        "Creative Commons {1}",
        "Creative Commons {1} 4.0 International License",
    )
    return LicenceFamily(
        tuple(
            template.format(*variant) for variant in variants for template in templates
        ),
        tuple(f"creativecommons.org/licenses/{code.lower()}" for code, _ in variants),
    )


def _short_name_phrases(name: str) -> tuple[str, ...]:
    """Return phrases in which an otherwise ambiguous short name refers to a licence."""
    return (
        f"License: {name}",
        f"Licensed under {name}",
        f"{name} licensed",
        f"SPDX-License-Identifier: {name}",
    )


FAMILIES = {
    "AGPL": _gnu_family("Affero General", "AGPL"),
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
            "Apache-2.0",
        ),
        (
            "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
            "apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
        ),
    ),
    "CC-BY": _creative_commons_family(("BY", "Attribution")),
    "CC-BY-NC": _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-ND": _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-SA": _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "GPL": _gnu_family("General", "GPL"),
    "ISC": LicenceFamily(
        ("ISC License",),
        (
            *_short_name_phrases("ISC"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "LGPL": _gnu_family("Lesser General", "LGPL"),
    "MIT": LicenceFamily(
        ("MIT License", "MIT-style license", "Expat License"),
        (
            *_short_name_phrases("MIT"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "this permission notice shall be included in all copies or substantial portions of the Software",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "proprietary": LicenceFamily(
        ("proprietary license",),
        (
            "All rights reserved",
            "Copyright (c) the publisher. All rights reserved",
            "No part of this publication may be reproduced or transmitted in any form without written permission",
        ),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
}

# Templates for statements that declare a licence by name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under a {} unless otherwise noted.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "Copyright (c) the authors. All rights reserved. Licensed under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Negative examples: names outside the supported families, and sentences that use licence terms without declaring one.
OTHER_LICENCE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License",
    "Eclipse Public License",
    "Open Font License, Version 1.1",
    "Open Government Licence v3.0",
    "following terms",
    "gambling act",
    "laws of the state",
    "same license",
    "zlib License",
)
HARD_NEGATIVES = (
    "He lost his driving license and must apply for a new one.",
    "Researchers at MIT released a study of the general public.",
    "She studied at MIT and works in software.",
    "The Apache web server was updated to version 2.0 last year.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "The House of Commons debated the rights of creative workers.",
    "All seats are reserved, and permission is required to enter.",
    "Mozilla released a new version of its browser to the public.",
    "Send a copy of this file to the authors and cc the publisher.",
    "The domain is open to the public free of charge.",
    "This work was published under the terms of a grant from the foundation.",
    "Human rights apply to any person, with or without a notice.",
)
