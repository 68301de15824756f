"""License detection templates: license names and the standard notices published by their stewards."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license.

    Attributes:
        label: License identifier. Must not contain a comma.
        text: Reference text, most of which must appear in a document for it to match.
        key_phrases: Parts of ``text`` that must match word for word. Defaults to the entire text.
        base: Whether this is the base name of a license family, for which every occurrence is counted.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    base: bool = False


def _gnu_notice_template(label: str, name: str, version: str) -> Template:
    text = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return Template(label, text, (name, f"version {version}"))


TEMPLATES = (
    Template("gpl", "GNU General Public License", base=True),
    Template("apache", "Apache License", base=True),
    Template("cc-by", "CC BY", base=True),
    Template("mit", "MIT License", base=True),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(name.lower(), f"SPDX-License-Identifier: {name}")
        for name in (
            "MIT",
            "Apache-2.0",
            "GPL-2.0",
            "GPL-3.0",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "MPL-2.0",
            "ISC",
        )
    ),
    _gnu_notice_template("gpl-2.0", "GNU General Public License", "2"),
    _gnu_notice_template("gpl-3.0", "GNU General Public License", "3"),
    _gnu_notice_template("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice_template("lgpl-3.0", "GNU Lesser General Public License", "3"),
    _gnu_notice_template("agpl-3.0", "GNU Affero General Public License", "3"),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache", "2.0", "except in compliance"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        ("endorse or promote products",),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted",),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("alter it and redistribute it freely",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
