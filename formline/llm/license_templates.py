"""License notice templates: word sequences with required key phrases."""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A tokenized variant of a license notice.

    Attributes:
        label: License identifier.
        words: Words of the notice, in order.
        key_phrases: Word offset and length of each phrase that must match exactly.
    """

    label: str
    words: tuple[str, ...]
    key_phrases: tuple[tuple[int, int], ...]

    @classmethod
    def parse(cls, label: str, notice: str) -> "Template":
        """Parse a notice whose key phrases are enclosed in square brackets."""
        words, key_phrases = [], []
        parts = re.split(
            r"[\[\]]", notice.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        for index, part in enumerate(parts):
            part_words = re.findall(WORD_PATTERN, part)
            if index % 2 and part_words:
                key_phrases.append((len(words), len(part_words)))
            words += part_words
        if not key_phrases:
            raise ValueError(f"the notice of {label} has no key phrase")
        return cls(label, tuple(words), tuple(key_phrases))


# Common short-form references to three licenses.
_MENTIONS = {
    "mit": "[under the MIT license]",
    "apache-2": "[Apache License, Version 2]",
    "cc-by-nc": "[CC BY-NC]",
}

# Opening sentences, standard headers, names and SPDX tags of public licenses.
_NOTICES = {
    "agpl": [
        "under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation"
    ],
    "all-rights-reserved": ["[All rights reserved]"],
    "apache-2": [
        "Licensed under the [Apache License, Version 2.0] (the License); "
        "[you may not use this file except in compliance] with the License",
        "[SPDX-License-Identifier: Apache-2.0]",
    ],
    "bsd": [
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
        "[SPDX-License-Identifier: BSD]",
    ],
    "cc-by": [
        "licensed under a [Creative Commons Attribution 4.0] International License",
        "licensed under [CC BY 4.0]",
    ],
    "cc-by-nc": [
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License"
    ],
    "cc-by-sa": [
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
        "licensed under [CC BY-SA] 4.0",
    ],
    "cc0": ["[CC0 1.0] Universal Public Domain Dedication"],
    "gpl-2": [
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "[either version 2] of the License",
        "licensed under the [GNU General Public License, version 2]",
        "[SPDX-License-Identifier: GPL-2.0]",
    ],
    "gpl-3": [
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "[either version 3] of the License",
        "licensed under the [GNU General Public License, version 3]",
        "[SPDX-License-Identifier: GPL-3.0]",
    ],
    "isc": [
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose with or without fee] "
        "is hereby granted"
    ],
    "lgpl": [
        "under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation"
    ],
    "mit": [
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
        "[SPDX-License-Identifier: MIT]",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]"
    ],
    "unlicense": [
        "This is [free and unencumbered software] released into the [public domain]"
    ],
}

MENTIONS = tuple(Template.parse(label, mention) for label, mention in _MENTIONS.items())
TEMPLATES = MENTIONS + tuple(
    Template.parse(label, notice) for label in _NOTICES for notice in _NOTICES[label]
)
