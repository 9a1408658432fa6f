from tests.llm.corpus_rows import documents, with_clashes
from vitrine.llm.licence_texts import NAMES, PARAGRAPHS, templates
from vitrine.llm.licences import LicenceTemplates, find_licences, word_pairs


def test_size_bounds_lose_no_template():
    bank = LicenceTemplates(templates(), 0.8)
    own = [(licence, word_pairs(" ".join("".join(c if c.isalnum() else " " for c in text.lower()).split()).encode())) for licence, text in templates()]
    for text in ("licensed under the apache license version 2 0", "released under the mit license today", "this work is licensed under cc by nc 4 0", "under the", "mit"):
        pairs = word_pairs(text.encode())
        dice, licence = min((-2 * len(pairs & x) / (len(pairs) + len(x)), name) for name, x in own)
        assert bank.best(text.encode()) == ((licence, -dice) if -dice >= 0.8 else None)


def test_notices_in_texts(spark):
    wrapped = PARAGRAPHS["ISC"].replace(",", ",\n")
    texts = ["Released under the MIT License.", "First line.\n\n// LICENSED under the  Apache License, version 2.0\nmore of the text", f"Some words.\n\n{wrapped}\n\nthe end",
             "a license to read books under the tree", None, ""]
    found = find_licences(with_clashes(documents(spark, [(k, x, "en", "a", 1) for k, x in enumerate(texts)]), "licences")).collect()
    assert [[(y.licence, y.first_line) for y in x.licences] for x in found] == [[("MIT", 0)], [("Apache-2.0", 2)], [("ISC", 2)], [], [], []]
    assert find_licences(documents(spark)).count() == 9 and find_licences(documents(spark, [])).count() == 0


def named(text):
    """Licence, first and last line of each notice."""
    return [(x["licence"], x["first_line"], x["last_line"]) for x in LicenceTemplates(templates(), 0.8).matches(text.encode())]


def test_notices_that_share_their_lines():
    assert named("Licensed under the MIT License. See License.txt in the project root for license information.") == [("MIT", 0, 0)]
    assert named("Copyright 2021 Jane Doe. Licensed under the MIT License.") == [("MIT", 0, 0)]  # a made-up name
    wrapped = PARAGRAPHS["ISC"].replace(",", ",\n")
    assert named(f"Released under the MIT License.\nParts are older. {wrapped} And more.") == [("MIT", 0, 0), ("ISC", 1, 1 + wrapped.count("\n"))]
    assert named("This work is licensed under terms that nobody knows.") == []
    assert named("Many compare it to the GNU General Public License, version 3, which is longer.") == []
    assert named("The GNU General Public License, version 3") == [("GPL-3.0", 0, 0)]


def test_near_relatives_keep_their_names():
    header = ("This {0} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {1} Public License as published by\n"
              "the Free Software Foundation; either version {2} of the License, or\n(at your option) any later version.\n")
    for licence, words in {"GPL-2.0": ("program", "General", "2"), "GPL-3.0": ("program", "General", "3"), "LGPL-2.0": ("library", "Library General", "2"), "LGPL-2.1": ("library", "Lesser General", "2.1"),
                           "LGPL-3.0": ("library", "Lesser General", "3"), "AGPL-3.0": ("program", "Affero General", "3")}.items():
        assert named(header.format(*words)) == [(licence, 0, 3)]
    two = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
           "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
           "in the documentation and/or other materials provided with the distribution.\n\n")
    three = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    warranty = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    assert [x[0] for x in map(lambda x: named(x)[0], (two + warranty, two + three + warranty))] == ["BSD-2-Clause", "BSD-3-Clause"]
    assert len(named(two + warranty)) == len(named(two + three + warranty)) == 1


def test_tags_and_file_headers():
    for licence in NAMES:
        assert named(f"#!/bin/sh\n# SPDX-License-Identifier: {licence}\nset -e") == [(licence, 1, 1)]
    assert named("// SPDX-License-Identifier: GPL-2.0-or-later") == [("GPL-2.0", 0, 0)]
    assert named("// SPDX-License-Identifier: Zlib") == named("// SPDX-License-Identifier: CC-BY-3.0") == []
    assert named("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
                 " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */") == [("MPL-2.0", 0, 2)]
    assert named("Licensed under the GNU General Public License.") == [("GPL", 0, 0)]


def test_each_template_is_found_under_its_own_name():
    assert [(x, [y[0] for y in named(text)]) for x, text in templates()] == [(x, [x]) for x, _ in templates()]
