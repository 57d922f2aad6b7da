"""Default templates for license detection."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to match, and the ``label`` assigned on a match.

    Without ``key_phrases`` the text must match word for word. With them the match may be fuzzy, as long as
    every key phrase occurs near the position where the template's rare words align.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The shortest common phrases that identify three licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# SPDX identifiers by label. Each is matched as a prefix, so it also covers variants such as "-or-later".
_SPDX_IDS = {
    "agpl": ("AGPL",),
    "apache-2": ("Apache-2.0",),
    "artistic": ("Artistic",),
    "boost": ("BSL-1.0",),
    "bsd": ("BSD", "0BSD"),
    "cddl": ("CDDL",),
    "epl": ("EPL",),
    "eupl": ("EUPL",),
    "gfdl": ("GFDL",),
    "gpl-2": ("GPL-2.0",),
    "gpl-3": ("GPL-3.0",),
    "isc": ("ISC",),
    "lgpl": ("LGPL",),
    "mit": ("MIT",),
    "mpl-1": ("MPL-1",),
    "mpl-2": ("MPL-2.0",),
    "odbl": ("ODbL",),
    "ofl": ("OFL",),
    "unlicense": ("Unlicense",),
    "zlib": ("Zlib",),
}

# License names as they appear in free text, by label.
_LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "AGPLv3"),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2": ("Apache License 2.0", "Apache 2.0 license"),
    "artistic": ("Artistic License 1.0", "Artistic License 2.0"),
    "boost": ("Boost Software License",),
    "bsd": ("BSD 2-Clause", "BSD 3-Clause", "under the BSD license"),
    "cc0": ("CC0 1.0", "creativecommons.org/publicdomain/zero"),
    "cddl": ("Common Development and Distribution License",),
    "epl": ("Eclipse Public License",),
    "eupl": ("European Union Public Licence",),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2": (
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "GPLv2",
    ),
    "gpl-3": (
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPLv2",
        "LGPLv3",
    ),
    "mit": ("under the MIT licence", "MIT licensed"),
    "mpl-1": ("Mozilla Public License Version 1",),
    "mpl-2": ("Mozilla Public License Version 2.0", "Mozilla Public License 2.0"),
    "odbl": ("Open Database License",),
    "ofl": ("SIL Open Font License",),
}

# Creative Commons license titles by code, and the published versions.
_CREATIVE_COMMONS_TITLES = {
    "by": ("Attribution",),
    "by-sa": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "by-nd": ("Attribution-NoDerivs", "Attribution-NoDerivatives"),
    "by-nc": ("Attribution-NonCommercial", "Attribution-Non Commercial"),
    "by-nc-sa": (
        "Attribution-NonCommercial-ShareAlike",
        "Attribution-NonCommercial-Share Alike",
    ),
    "by-nc-nd": (
        "Attribution-NonCommercial-NoDerivs",
        "Attribution-NonCommercial-NoDerivatives",
    ),
}
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _generate_creative_commons_phrases(code: str) -> Iterator[str]:
    """Yield the short code, title and URL phrases for a Creative Commons license.

    Including the version ensures that no further license term follows, and avoids false positives on "cc by".
    """
    for version in _CREATIVE_COMMONS_VERSIONS:
        yield f"CC BY {version}" if code == "by" else f"CC {code.upper()}"
        yield from (
            f"Creative Commons {title} {version}"
            for title in _CREATIVE_COMMONS_TITLES[code]
        )
        yield f"creativecommons.org/licenses/{code}/{version}"


def _generate_statements() -> Iterator[LicenseTemplate]:
    for label, names in _LICENSE_NAMES.items():
        yield from (LicenseTemplate(label, name) for name in names)
    for label, spdx_ids in _SPDX_IDS.items():
        yield from (
            LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in spdx_ids
        )
    for code in _CREATIVE_COMMONS_TITLES:
        yield from (
            LicenseTemplate(f"cc-{code}", phrase)
            for phrase in _generate_creative_commons_phrases(code)
        )


STATEMENTS = tuple(
    template
    for template in dict.fromkeys(_generate_statements())
    if template not in BASE_PHRASES
)

_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

# The opening sentences of standard license texts and headers.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        ("in compliance with the License", "apache.org/licenses/LICENSE-2.0"),
    ),
    LicenseTemplate(
        "gpl-2", _GPL_NOTICE.format(2), ("GNU General Public License", "version 2")
    ),
    LicenseTemplate(
        "gpl-3", _GPL_NOTICE.format(3), ("GNU General Public License", "version 3")
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*BASE_PHRASES, *STATEMENTS, *NOTICES)
