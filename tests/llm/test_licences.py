"""Licence texts are found however their lines are broken."""

from __future__ import annotations

import re
import textwrap

import pytest

from sensorlens.llm import licences

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
TEXTS = {
    "MIT": """MIT License

Copyright (c) 2020 A. Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM.""",
    "BSD-2-Clause": BSD + BSD_END,
    "BSD-3-Clause": BSD + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
""" + BSD_END,
    "ISC": """Copyright (c) 2020, A. Nobody

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/

SPDX-License-Identifier: EPL-2.0""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, for any purpose.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "Apache-2.0": """Copyright 2020 A. Nobody

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
}


def test_each_licence_is_found_as_written_on_one_line_and_rewrapped(spark):
    forms = {"written": str, "one line": lambda t: " ".join(t.split()), "wrapped": lambda t: textwrap.fill(" ".join(t.split()), 50)}
    rows = [(name, form, change(text)) for name, text in TEXTS.items() for form, change in forms.items()]
    found = licences.scan(spark.createDataFrame(rows, "name string, form string, text string"))
    wrong = [tuple(r) for r in found.select("doc.name", "doc.form", "licences").collect() if r["licences"] != [r["name"]]]
    assert not wrong


@pytest.mark.parametrize("name", licences.SENTENCES)
def test_known_sentences_hold_no_sentence_end(name):
    assert len(re.split(licences._END, licences.SENTENCES[name])) == 1


def test_denied_licences_are_not_reported(spark):
    texts = {
        "No part of this site is licensed under the MIT License.": [], "It is no longer released under the MIT License.": [],
        "This isn't licensed under the Apache License 2.0.": [], "Notes\nLicensed under the Apache License 2.0.": ["Apache-2.0"],
        "Do not panic. This page is licensed under the MIT License.": ["MIT"],
    }
    found = licences.scan(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r[0]: r[1] for r in found.select("doc.text", "licences").collect()} == texts


def test_long_sentences_are_judged_whole(spark):
    # Made-up text without full stops.
    words, notice = "word " * 50_000, "released under the MIT License."
    texts = {
        f"{words}is {notice}": ["MIT"], f"Not {words}is {notice}": [], f"{words}isn't {words}{notice}": [],
        f"Released under {words}no {notice}": [], f"It is not {words}. It is {notice}": ["MIT"],
    }
    found = licences.scan(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r[0]: r[1] for r in found.select("doc.text", "licences").collect()} == texts


def test_tags_name_the_licences_of_their_expression(spark):
    tag = "SPDX-License-Identifier:"
    texts = {
        f"# {tag} MIT\nimport os": ["MIT"], f"/* {tag} GPL-2.0+ */": ["GPL-2.0-or-later"],
        f"{tag} (MIT OR Apache-2.0)\n": ["MIT", "Apache-2.0"], f"It says {tag} ISC.": ["ISC"],
        f"// {tag} GPL-2.0-only WITH Classpath-exception-2.0 OR MIT": ["MIT", "GPL-2.0-only"],
        f"{tag} Nobody-1.0": [], f"{tag}": [], f"{tag}\nMIT": ["MIT"], f"{tag}\n\nMIT": [],
        f"Released under the MIT License.\n{tag} MIT": ["MIT"],
    }
    found = licences.scan(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r[0]: r[1] for r in found.select("doc.text", "licences").collect()} == texts
