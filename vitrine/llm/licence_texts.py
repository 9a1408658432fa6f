"""Licence templates: short notices made by rule, and the file headers, titles
and paragraphs that projects copy into their files."""

from __future__ import annotations

#: Names under which notices cite a licence. GPL, LGPL and AGPL stand for
#: notices that name no version.
NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
    "GPL": ["the GNU General Public License", "the GNU GPL"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2", "LGPL-2.0"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "LGPL-2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPL-3.0"],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal public domain dedication"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
PHRASES = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.",
           "This project is licensed under {}.", "This software is released under {}."]
PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and
        neighboring rights to this software to the public domain worldwide. This software is distributed without any
        warranty.""",
}
_BSD_CLAUSES = """Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""
_GNU_ONLY = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public
    License version {} as published by the Free Software Foundation."""
_GNU = {"GPL-2.0": ("program", "General", "2"), "GPL-3.0": ("program", "General", "3"), "LGPL-2.0": ("library", "Library General", "2"),
        "LGPL-2.1": ("library", "Lesser General", "2.1"), "LGPL-3.0": ("library", "Lesser General", "3"), "AGPL-3.0": ("program", "Affero General", "3")}
#: How the full texts begin.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
    "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License",
    "CC-BY-NC-ND-4.0": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License",
}


def templates() -> list[tuple[str, str]]:
    """Licence id and text of every template."""
    notices = [(licence, phrase.format(name)) for licence, names in NAMES.items() for name in names for phrase in PHRASES]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    bsd = f"{PARAGRAPHS['BSD-3-Clause']} {_BSD_CLAUSES}"
    gnu = [(licence, text.format(*words)) for licence, words in _GNU.items() for text in (_GNU_HEADER, _GNU_ONLY)]
    return [*notices, *tags, *PARAGRAPHS.items(), ("BSD-2-Clause", bsd), ("BSD-3-Clause", f"{bsd} {_BSD_THIRD}"), *gnu, *TITLES.items()]
