"""The licence phrases and notices that a scan looks for by default."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text to match. Without `key_phrases` it is a base phrase, which must match word for word.

    With them it is a notice, which allows fuzzy matches as long as all key phrases are present.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# The standard notices and opening sentences of common public licences.
NOTICES = (
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 International",
        ("Commons Attribution 4.0",),
    ),
    Template("cc-by-nc", "CC BY-NC", ("CC BY-NC",)),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("Attribution-NonCommercial",),
    ),
    Template("cc-by-nd", "CC BY-ND", ("CC BY-ND",)),
    Template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        ("Attribution-NoDerivatives",),
    ),
    Template("cc-by-sa", "CC BY-SA", ("CC BY-SA",)),
    Template(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("Attribution-ShareAlike",),
    ),
    Template("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
        ("for any purpose with or without fee", "hereby granted"),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
