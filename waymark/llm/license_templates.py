"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license, with the key phrases that a match must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def exact_phrase_template(label: str, text: str) -> LicenseTemplate:
    """Create a template whose entire text must match word for word."""
    return LicenseTemplate(label, text, (text,))


# Short license statements counted in a scan's base metrics.
BASE_TEMPLATES = (
    exact_phrase_template("mit", "under the mit license"),
    exact_phrase_template("apache-2", "apache license version 2"),
    exact_phrase_template("cc-by-nc", "cc by nc"),
)

# Labels by SPDX identifier.
_SPDX_LABELS = {
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "CC0-1.0": "cc0",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl-2",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
}

# GNU license names and versions by label.
_GNU_LICENSES = {
    "agpl-3": ("GNU Affero General Public License", "version 3"),
    "gpl-2": ("GNU General Public License", "version 2"),
    "gpl-3": ("GNU General Public License", "version 3"),
    "lgpl-2": ("GNU Lesser General Public License", "version 2"),
    "lgpl-3": ("GNU Lesser General Public License", "version 3"),
}
_GNU_NOTICE_FORMATS = (
    "the {}, {}",
    "under the terms of the {} as published by the Free Software Foundation, either {} of the License",
)

# Excerpts from license texts and their standard notices.
_EXCERPT_TEMPLATES = (
    exact_phrase_template("all-rights-reserved", "All rights reserved"),
    exact_phrase_template("apache-2", "apache.org/licenses/LICENSE-2.0"),
    exact_phrase_template("apache-2", "Apache License 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    exact_phrase_template("cc-by", "CC BY 4.0"),
    exact_phrase_template("cc-by", "Creative Commons Attribution 4.0"),
    exact_phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    exact_phrase_template("cc-by-nd", "CC BY-ND"),
    exact_phrase_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    exact_phrase_template("cc-by-sa", "CC BY-SA"),
    exact_phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    exact_phrase_template("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    exact_phrase_template("mpl-2", "Mozilla Public License Version 2.0"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (
    *BASE_TEMPLATES,
    *_EXCERPT_TEMPLATES,
    *(
        exact_phrase_template(label, f"SPDX-License-Identifier: {identifier}")
        for identifier, label in _SPDX_LABELS.items()
    ),
    *(
        LicenseTemplate(label, notice_format.format(*key_phrases), key_phrases)
        for label, key_phrases in _GNU_LICENSES.items()
        for notice_format in _GNU_NOTICE_FORMATS
    ),
)
