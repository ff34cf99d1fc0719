"""Default templates for the license scanner: license names and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies the license ``label``.

    A match must contain all ``key_phrases`` word for word. If none are given, the whole ``text`` is the key phrase.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the three most common license families.
FAMILY_NAMES = (
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
)

# Short names that identify a specific version or variant.
VARIANT_NAMES = (
    Template("apache-2.0-name", "apache-2.0", "Apache License, Version 2.0"),
    Template("gpl-2.0-name", "gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0-name", "gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl-name", "lgpl", "Lesser General Public License"),
    Template("agpl-name", "agpl", "Affero General Public License"),
    Template("mpl-name", "mpl", "Mozilla Public License"),
    Template("epl-name", "epl", "Eclipse Public License"),
    Template("cc0-name", "cc0-1.0", "CC0 1.0"),
    Template("reserved-rights", "all-rights-reserved", "All rights reserved"),
)

# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NAMES = tuple(
    Template(f"cc-{short}-{form}", f"cc-{short}-4.0", f"{text} 4.0")
    for short, long in _CREATIVE_COMMONS_TERMS.items()
    for form, text in (("short", f"CC {short}"), ("long", f"Creative Commons {long}"))
)

# Identifiers recognized in SPDX tags.
_SPDX_IDS = (
    "mit",
    "isc",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "gpl-2.0",
    "gpl-3.0",
    "mpl-2.0",
    "unlicense",
)
SPDX_TAGS = tuple(
    Template(f"{label}-tag", label, f"SPDX-License-Identifier: {label}")
    for label in _SPDX_IDS
)

# Opening sentences of each license's standard notice.
NOTICES = (
    Template(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-2.0-notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("apache", "2.0", "in compliance with"),
    ),
    *(
        Template(
            f"gpl-{version}.0-notice",
            f"gpl-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            f"by the Free Software Foundation, either version {version} of the License",
            ("gnu general public", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Template(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0-notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public", "2.0"),
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + VARIANT_NAMES + CREATIVE_COMMONS_NAMES + SPDX_TAGS + NOTICES
