"""Notice templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice. Without key phrases it must match word for word; with them, the other words may vary."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The licence report counts every occurrence of these phrases.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Short names that identify a licence on their own.
_SHORT_NAMES = {
    "agpl": ("AGPLv3",),
    "apache-2": ("Apache License 2.0", "Apache 2.0 License"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "bsl-1": ("Boost Software License",),
    "cc-by": ("Creative Commons Attribution 3.0", "Creative Commons Attribution 4.0"),
    "epl": ("Eclipse Public License",),
    "gpl-2": ("GPLv2", "GPL v2"),
    "gpl-3": ("GPLv3", "GPL v3"),
    "isc": ("ISC License",),
    "lgpl": ("LGPLv2", "LGPLv3"),
    "mit": ("MIT License",),
    "mpl-2": ("Mozilla Public License Version 2.0",),
}
# Maps SPDX identifier prefixes to licence labels.
_SPDX_TAGS = {
    "AGPL": "agpl",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "BSL-1.0": "bsl-1",
    "EPL": "epl",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

# Short names, SPDX tags and opening words of public licence texts.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    *(
        LicenseTemplate(label, name)
        for label, names in _SHORT_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {tag}")
        for tag, label in _SPDX_TAGS.items()
    ),
    LicenseTemplate(
        "agpl",
        "under the GNU Affero General Public License",
        ("Affero General Public",),
    ),
    LicenseTemplate(
        "lgpl",
        "under the GNU Lesser General Public License",
        ("Lesser General Public",),
    ),
    LicenseTemplate(
        "gpl-2",
        "under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "mpl-2",
        "terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial License",
        ("Attribution-NonCommercial",),
    ),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike License",
        ("Attribution-ShareAlike",),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("free of charge", "obtaining a copy"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
