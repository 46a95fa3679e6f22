"""Default notice templates for license scanning. Double brackets mark the words that identify a license."""

from __future__ import annotations

# License grant phrases that precede a license name.
GRANTS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

# Common license names, keyed by SPDX identifier (or by license family when no version is stated).
NAMES = {
    "Apache": ["the [[Apache License]]"],
    "Apache-2.0": [
        "the [[Apache]] License, Version [[2.0]]",
        "the [[Apache]] License [[2.0]]",
        "the [[Apache 2.0]] License",
    ],
    "BSD": ["the [[BSD License]]"],
    "BSD-2-Clause": ["the [[BSD 2-Clause]] License"],
    "BSD-3-Clause": ["the [[BSD 3-Clause]] License"],
    "CC0-1.0": ["[[CC0 1.0]]"],
    "EPL": ["the [[Eclipse Public License]]"],
    "EPL-2.0": ["the [[Eclipse]] Public License [[2.0]]"],
    "ISC": ["the [[ISC License]]"],
    "MIT": ["the [[MIT License]]"],
    "MPL": ["the [[Mozilla Public License]]"],
    "MPL-2.0": [
        "the [[Mozilla]] Public License, v. [[2.0]]",
        "the [[Mozilla]] Public License [[2.0]]",
    ],
}
# GNU license families with their names and versions.
GNU_FAMILIES = [
    ("AGPL", "the GNU [[Affero General Public]] License", ["3"]),
    ("GPL", "the GNU [[General Public]] License", ["1", "2", "3"]),
    ("LGPL", "the GNU [[Lesser General Public]] License", ["2.1", "3"]),
    ("LGPL", "the GNU [[Library General Public]] License", ["2"]),
]
# Creative Commons terms, the combinations in use, and their versions.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
# Excerpts from the license texts.
PASSAGES = {
    "All-Rights-Reserved": "All rights reserved.",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": (
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "[[endorse or promote]] products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the [[Mozilla]] Public License, v. [[2.0]].",
    "Unlicense": "This is free and unencumbered software released into the [[public domain]].",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (license, text) pairs for all grant and name combinations, SPDX tags, GNU headers and ``PASSAGES``."""
    names = dict(NAMES)
    templates = list(PASSAGES.items())
    for family, name, versions in GNU_FAMILIES:
        names.setdefault(family, []).append(name)
        for version in versions:
            identifier, short_name = (
                f"{family}-{float(version)}",
                f"the [[{family}v{version}]]",
            )
            names[identifier] = [
                f"{name}, version [[{version}]]",
                f"{name} [[v{version}]]",
                short_name,
            ]
            header = f"under the terms of {name} as published by the Free Software Foundation"
            templates.append(
                (identifier, f"{header}, either [[version {version}]] of the License")
            )
    for terms in CC_LICENSES:
        expanded_terms = "-".join(CC_TERMS[term] for term in terms.split("-"))
        for suffix in ("", *(f"-{version}" for version in CC_VERSIONS)):
            full_names = [
                f"{article} [[Creative Commons {expanded_terms}{suffix}]]"
                for article in ("a", "the")
            ]
            names[f"CC-{terms}{suffix}"] = [f"[[CC {terms}{suffix}]]", *full_names]
    for identifier, aliases in names.items():
        templates.append((identifier, f"SPDX-License-Identifier: [[{identifier}]]"))
        templates += [
            (identifier, f"{grant} {name}") for grant in GRANTS for name in aliases
        ]
    return templates
