"""Notice templates used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. Braces mark key phrases, which must match word for word."""

    label: str
    text: str


# Name-only templates for the three most common licence families.
NAME_TEMPLATES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# Label, name and versions of the GNU licences.
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)
# Code and name of the Creative Commons licences.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
# Short identifiers from the SPDX licence list.
_SPDX_IDENTIFIERS = (
    """AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC
    LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense""".split()
)
# Distinctive sentences from public licences and their standard headers.
_SENTENCE_TEMPLATES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}",
    ),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template("epl-2.0", "under the terms of the {Eclipse Public License} {2.0}"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal"),
    Template("proprietary", "{All rights reserved}"),
)


def _build_gnu_templates(
    label: str, name: str, version: str
) -> tuple[Template, Template]:
    versioned_label = f"{label}-{float(version)}"
    publisher_clause = "as published by the Free Software Foundation, either"
    return (
        Template(versioned_label, f"{{{name}}}, {{version {version}}}"),
        Template(
            versioned_label,
            f"{{{name}}} {publisher_clause} {{version {version}}} of the License",
        ),
    )


NOTICE_TEMPLATES = (
    *_SENTENCE_TEMPLATES,
    *(
        template
        for label, name, versions in _GNU_LICENSES
        for version in versions
        for template in _build_gnu_templates(label, name, version)
    ),
    *(
        Template(f"cc-{code.lower()}-{version}", f"{{{name_variant} {version}}}")
        for code, name in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for name_variant in (f"CC {code}", f"Creative Commons {name}")
    ),
    *(
        Template(spdx_id.lower(), f"{{SPDX-License-Identifier: {spdx_id}}}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
)

TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES)
