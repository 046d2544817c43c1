"""Wording of common licence notices, by SPDX identifier.

Long licences are known by how their text begins. What a notice must say to be
told from its relatives stands in ``TELLING``.
"""

from __future__ import annotations

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_DISCLAIMER = 'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties are disclaimed.'


def _gnu(name: str, version: str) -> list[str]:
    """A short notice, the notice that programs carry, and how the licence itself begins."""
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"GNU {name} Version {version}, Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim "
        "copies of this license document, but changing it is not allowed.",
    ]


TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
        "contributes to the creation of, or owns Covered Software.",
    ],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        f"products derived from this software without specific prior written permission. {_BSD_DISCLAIMER}"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

# Patterns that the matched words, in lower case with one space between them, must have.
TELLING: dict[str, str] = {
    "MIT": r"\bmit\b|permission is hereby granted",
    "Apache-2.0": r"\bapache\b.*\b2 0\b",
    "GPL-2.0": r"(?=.*\bgnu general public license\b).*\bversion 2\b(?! 1\b)",
    "GPL-3.0": r"(?=.*\bgnu general public license\b).*\bversion 3\b",
    "LGPL-2.1": r"(?=.*\blesser general\b).*\bversion 2 1\b",
    "LGPL-3.0": r"(?=.*\blesser general\b).*\bversion 3\b",
    "AGPL-3.0": r"(?=.*\baffero general\b).*\bversion 3\b",
    "MPL-2.0": r"\bmozilla\b.*\b2 0\b",
    "BSD-2-Clause": r"^(?!.*\bneither the name\b)",
    "BSD-3-Clause": r"\bneither the name\b",
    "CC-BY-4.0": r"\b(?:by|attribution) 4 0\b",
    "CC-BY-SA-4.0": r"\b(?:by sa|sharealike) 4 0\b",
    "CC-BY-NC-4.0": r"\b(?:by nc|noncommercial) 4 0\b",
}
