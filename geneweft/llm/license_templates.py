"""Standard templates for detecting license declarations in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Template:
    # The SPDX identifier, if one exists.
    license: str
    # One of CATEGORIES.
    category: str
    wording: str
    # Keywords that distinguish a longer template from other licenses. All are required to match.
    naming: str = ""


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Licenses as (identifier, category, *aliases).
_LICENSE_NAMES = (
    (
        "CC0-1.0",
        "public_domain",
        "CC0",
        "Creative Commons Zero",
        "Creative Commons CC0",
    ),
    ("Unlicense", "public_domain"),
    ("0BSD", "permissive"),
    ("Apache-2.0", "permissive", "Apache Software License 2.0"),
    ("Artistic-1.0-Perl", "permissive"),
    ("Artistic-2.0", "permissive"),
    ("BSD-2-Clause", "permissive", "2-Clause BSD", "Simplified BSD"),
    ("BSD-3-Clause", "permissive", "3-Clause BSD", "New BSD"),
    ("BSL-1.0", "permissive", "Boost Software License 1.0"),
    ("ECL-2.0", "permissive", "Educational Community License 2.0"),
    ("ISC", "permissive"),
    ("MIT", "permissive"),
    ("MIT-0", "permissive", "MIT No Attribution"),
    ("Zlib", "permissive"),
    ("CDDL-1.0", "copyleft"),
    ("EPL-1.0", "copyleft", "Eclipse Public License 1.0"),
    ("EPL-2.0", "copyleft", "Eclipse Public License 2.0"),
    ("EUPL-1.2", "copyleft", "European Union Public License 1.2"),
    ("MPL-1.1", "copyleft", "Mozilla Public License 1.1"),
    ("MPL-2.0", "copyleft", "Mozilla Public License 2.0"),
    ("BUSL-1.1", "restricted", "Business Source License 1.1"),
    ("SSPL-1.0", "restricted", "Server Side Public License"),
)
# GNU licenses as (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3"),
)
# Creative Commons licenses as (code, name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Grant clauses for licenses that are usually quoted rather than cited by name.
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_MPL_NOTICE = "is subject to the terms of the Mozilla Public License, v. 2.0"
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def standard_templates() -> list[Template]:
    """Return name templates for all licenses, plus grant clauses or full texts for common ones.

    Full texts are the published versions without their "how to apply" appendices.
    """
    name_templates = list(_name_templates())
    categories = {template.license: template.category for template in name_templates}
    text_paths = sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    return [
        *name_templates,
        *_passage_templates(),
        *(
            _whole(path.stem, categories[path.stem], path.read_text("utf-8"))
            for path in text_paths
        ),
        Template(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved"),
    ]


def _name_templates() -> Iterator[Template]:
    gnu = [
        (spdx_id, "copyleft", f"{name} {version}")
        for spdx_id, name, version in _GNU_LICENSES
    ]
    for spdx_id, category, *aliases in [*_LICENSE_NAMES, *gnu]:
        for name in [spdx_id, *aliases]:
            yield Template(spdx_id, category, f"licensed under {name}")
    for code, name, category in _CREATIVE_COMMONS:
        for version in ("2.0", "3.0", "4.0"):
            spdx_id = f"CC-{code}-{version}"
            yield Template(spdx_id, category, f"under {spdx_id}")
            yield Template(spdx_id, category, f"Creative Commons {name} {version}")


def _passage_templates() -> Iterator[Template]:
    for spdx_id, name, version in _GNU_LICENSES:
        notice = _GNU_NOTICE.format(name=name, version=version)
        yield Template(spdx_id, "copyleft", notice, f"{name} {version}")
    yield Template("MIT", "permissive", _MIT_GRANT)
    yield Template("ISC", "permissive", _ISC_GRANT)
    yield Template("BSD-2-Clause", "permissive", _BSD_GRANT)
    yield Template(
        "BSD-3-Clause", "permissive", _BSD_GRANT + _BSD_THIRD_CLAUSE, "endorse"
    )
    yield Template("MPL-2.0", "copyleft", _MPL_NOTICE, "Mozilla 2.0")
    yield Template("Unlicense", "public_domain", _UNLICENSE_GRANT)


def _whole(spdx_id: str, category: str, text: str) -> Template:
    """Build a full-text template that uses the license title as its required keywords.

    The title runs through the version number, falling back to the first line.
    """
    title = re.match(r"(?s).{0,100}?\s\d[\d.]*", text.lstrip()) or re.match(
        ".*", text.lstrip()
    )
    return Template(
        spdx_id, category, text, title[0].removeprefix("Creative Commons Legal Code")
    )
