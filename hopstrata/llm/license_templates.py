"""Licence notice templates used to train the classifier and validate its predictions."""

from collections.abc import Iterator
from typing import NamedTuple

# Labels for paragraphs with an unrecognised licence and with no licence, respectively.
UNKNOWN = "unknown"
NO_LICENSE = "none"


class LicenseFamily(NamedTuple):
    """The names and distinctive clauses that identify a licence family."""

    names: tuple[str, ...]
    clauses: tuple[str, ...] = ()


# Ordered from most to least restrictive.
FAMILIES = {
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ),
    ),
    "cc-by-nc": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
        ("You may not use the material for commercial purposes",),
    ),
    "cc-by-nd": LicenseFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "agpl": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3")
    ),
    "gpl": LicenseFamily(
        ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3")
    ),
    "lgpl": LicenseFamily(
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPLv3")
    ),
    "cc-by-sa": LicenseFamily(("CC BY-SA", "Creative Commons Attribution-ShareAlike")),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "MPL"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "cc-by": LicenseFamily(("CC BY", "Creative Commons Attribution")),
    "apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        ("You may not use this file except in compliance with the License",),
    ),
    "bsd": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification",
        ),
    ),
    "mit": LicenseFamily(
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "SPDX-License-Identifier: MIT",
            "Licensed under MIT",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Unlicense", "Creative Commons Zero"),
        (
            "This work is dedicated to the public domain",
            "Released into the public domain",
        ),
    ),
}

# Templates that grant a licence or only mention one. The placeholder takes the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}, Version 2.0.",
    "This work is licensed under the {}, version 3.",
    "This work is licensed under a {} 4.0 International License.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under {} 3.0; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "This Source Code Form is subject to the terms of the {}, v. 2.0.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)
MENTION_TEMPLATES = (
    "The {} is popular with many people, and it was written a long time ago.",
    "What is the difference between {} and the others?",
    "We talked about {} at the meeting.",
)

# Synthetic names that train the classifier to recognise grants of unknown licences.
PLACEHOLDER_NAMES = (
    "Example License",
    "Sample Public License",
    "Specimen Software License",
    "Placeholder General Agreement",
    "XYZ",
)

# Synthetic sentences that use licence vocabulary without granting a licence.
HARD_NEGATIVES = (
    "The driving license was issued under a new scheme for the general public.",
    "All seats are reserved, and the rights of passengers are posted at the door.",
    "The album was released under a different name, and version 2 is available free of charge.",
    "This work is part of a creative project by the commons committee.",
    "Licensed premises may not use the public square without permission.",
    "The source of the river lies in a public park, a domain that is distributed over three towns.",
    "Alle kommen mit dem Zug, und der Rechte geht mit.",
    "You can modify the file, copy the code and use the software for commercial purposes.",
)


def iter_labelled_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield ``(label, paragraph)`` training examples for every class."""
    for label, family in {
        **FAMILIES,
        UNKNOWN: LicenseFamily(PLACEHOLDER_NAMES),
    }.items():
        for name in family.names:
            yield from ((label, grant.format(name)) for grant in GRANT_TEMPLATES)
            yield from (
                (NO_LICENSE, mention.format(name)) for mention in MENTION_TEMPLATES
            )
        for clause in family.clauses:
            # A clause has only one wording, so oversample it to about half the weight of a name.
            yield from [(label, clause)] * (len(GRANT_TEMPLATES) // 2)
    yield from ((NO_LICENSE, sentence) for sentence in HARD_NEGATIVES)
