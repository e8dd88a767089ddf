import textwrap

from blotter.llm import licences
from tests.llm.rows import frame, no_documents, odd_documents, prose


def test_every_template_is_found_on_its_line_and_prose_is_not(spark):
    rows = [(k, f"{prose(k)}\n{text}\n{prose(k + 1)}") for k, (_, text) in enumerate(licences.TEMPLATES)]
    rows += [(100, prose(100)), (101, "The license of the driver was under the seat."), (102, "Permission is not granted to copy this.")]
    got = {r.doc_id: [tuple(n) for n in r.notices] for r in licences.licence_notices(frame(spark, rows)).collect()}
    assert got == {**{k: [(family, 1)] for k, (family, _) in enumerate(licences.TEMPLATES)}, 100: [], 101: [], 102: []}


def test_wrapped_notices_are_found_where_they_begin(spark):
    rows = []
    for k, (_, text) in enumerate(licences.TEMPLATES):
        for n, (width, mark) in enumerate([(76, "# "), (40, " * "), (30, "REM ")]):
            rows.append((3 * k + n, "\n".join([mark + "Copyright the authors", mark, *(mark + t for t in textwrap.wrap(text, width)), mark, prose(k)])))
    # The usual wording, which is longer than the template.
    rows.append((900, """Copyright (c) the authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""))
    rows.append((901, """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version.
x = 1"""))
    got = {r.doc_id: [tuple(n) for n in r.notices] for r in licences.licence_notices(frame(spark, rows)).collect()}
    expected = {3 * k + n: [(family, 2)] for k, (family, _) in enumerate(licences.TEMPLATES) for n in range(3)}
    assert got == {**expected, 900: [("mit", 2)], 901: [("gpl-3.0", 0)]}


def test_odd_rows(spark):
    assert all(r.notices == [] for r in licences.licence_notices(odd_documents(spark)).collect())
    assert licences.licence_notices(no_documents(spark)).count() == 0
