"""Default templates for license detection."""

from importlib import resources
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each license ID (SPDX where available) to its category and the titles used in notices.
_LICENSES = {
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0"),
    "CC-BY-NC-4.0": ("restricted", "CC BY-NC 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-ND-4.0": ("restricted", "CC BY-ND 4.0"),
    "CC-BY-SA-4.0": ("copyleft", "CC BY-SA 4.0"),
    "CC0-1.0": ("public-domain", "CC0 1.0 Universal"),
    "GPL": ("copyleft", "the GNU General Public License"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "ISC": ("permissive", "the ISC License"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "MIT": ("permissive", "the MIT License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License 2.0"),
    "Unlicense": ("public-domain", "the Unlicense"),
}
# Common prefixes of one-line license notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
# Full names of the abbreviations in Creative Commons license IDs.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


class Template(NamedTuple):
    license: str
    category: str
    text: str


def default_templates() -> list[Template]:
    """Return each license's one-line notices, SPDX tag and any longer text in ``license_texts``."""
    templates = [Template("All-Rights-Reserved", "proprietary", "All rights reserved.")]
    for license_id, (category, *titles) in _LICENSES.items():
        texts = [
            f"{prefix} {title}." for prefix in _NOTICE_PREFIXES for title in titles
        ]
        # Omit the leading "SPDX" so that the words common to all tags cannot match on their own.
        texts.append(f"License-Identifier: {license_id}")
        if license_id.startswith("CC-BY"):
            terms = "-".join(
                _CREATIVE_COMMONS_TERMS[part] for part in license_id.split("-")[1:-1]
            )
            title = f"a Creative Commons {terms} 4.0 International License"
            texts.append(f"This work is licensed under {title}.")
        license_file = (
            resources.files(__package__) / "license_texts" / f"{license_id}.txt"
        )
        if license_file.is_file():
            texts.append(license_file.read_text(encoding="utf-8"))
        templates += [Template(license_id, category, text) for text in texts]
    return templates
