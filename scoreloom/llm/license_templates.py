"""Templates for common license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Key phrases in brackets are required; other words only contribute to the score.

    A match is rejected if a word in ``not_before`` follows the first key phrase, since the text then names a more
    specific license.
    """

    label: str
    wording: str
    not_before: tuple[str, ...] = ()


BASE_PHRASES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# The first word of each Creative Commons restriction, in its various spellings.
_CC_TERMS = (
    "nc",
    "nd",
    "sa",
    "non",
    "noncommercial",
    "no",
    "noderivatives",
    "noderivs",
    "share",
    "sharealike",
)

# Names and opening sentences of public licenses, labeled with their lower-cased SPDX identifiers or family names.
NOTICE_TEMPLATES = (
    Template("agpl", "under the terms of the GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    Template("bsd-2-clause", "[BSD 2-Clause] License"),
    Template("bsd-3-clause", "[BSD 3-Clause] License"),
    Template(
        "bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"
    ),
    Template(
        "cc-by", "licensed under a [Creative Commons Attribution] License", _CC_TERMS
    ),
    Template("cc-by-nc", "under [CC BY-NC]", ("nd", "sa")),
    Template(
        "cc-by-nc",
        "[Creative Commons Attribution-NonCommercial]",
        ("noderivatives", "noderivs", "sharealike"),
    ),
    Template("cc-by-nc", "[Creative Commons Attribution Non-Commercial]"),
    Template("cc-by-nc-nd", "under [CC BY-NC-ND]"),
    Template(
        "cc-by-nc-nd", "[Creative Commons Attribution-NonCommercial-NoDerivatives]"
    ),
    Template("cc-by-nc-nd", "[Creative Commons Attribution-NonCommercial-NoDerivs]"),
    Template("cc-by-nc-sa", "under [CC BY-NC-SA]"),
    Template("cc-by-nc-sa", "[Creative Commons Attribution-NonCommercial-ShareAlike]"),
    Template("cc-by-nd", "under [CC BY-ND]"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivs]"),
    Template("cc-by-sa", "under [CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-sa", "[Creative Commons Attribution Share Alike]"),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("epl", "under the terms of the [Eclipse Public License]"),
    Template("gfdl", "under the terms of the [GNU Free Documentation License]"),
    Template("gpl-2.0", "licensed under the [GNU General Public License], [version 2]"),
    Template(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation either [version 2]",
    ),
    Template("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3.0", "licensed under the [GNU General Public License], [version 3]"),
    Template(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation either [version 3]",
    ),
    Template("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify, and/or distribute this software] for any purpose",
    ),
    Template("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy]",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl-2.0", "the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
