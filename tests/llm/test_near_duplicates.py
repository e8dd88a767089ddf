from blotter.llm import near_duplicates as nd
from blotter.llm.components import connected_components
from tests.llm.rows import frame, no_documents, odd_documents, prose


def components_by_hand(rows):
    sets = {}
    for i, text in rows:
        w = text.lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= 75 * either and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def edited(text, at):
    words = text.split()
    for k in at:
        words[k] = "edited" + str(k)
    return " ".join(words)


def test_links_equal_all_pairs(spark):
    # Copies with more and more edits: some reach the group only through others.
    rows = [(100 - k, edited(prose(1, 120), range(3, 3 + 9 * k, 9))) for k in range(12)]
    rows += [(200, prose(1, 120)), (201, "too short"), (202, "TOO Short"), (203, "too short too"), (204, prose(3))]
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(frame(spark, rows)).collect()}
    assert got == components_by_hand(rows)


def test_a_cluster_cut_into_chunks_keeps_its_links(spark, monkeypatch):
    rows = [(k, edited(prose(2, 150), [5 * k])) for k in range(20)]
    monkeypatch.setattr(nd, "CHUNK_SHINGLES", 700)
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(frame(spark, rows)).collect()}
    assert got == components_by_hand(rows)


def test_members_far_from_the_centre_of_a_crowded_cluster_keep_their_links(spark, monkeypatch):
    # A chain of ever more edited copies with a family of near copies around two of its links, and one lone relative.
    chain = [edited(prose(4, 120), range(3, 3 + 9 * k, 9)) for k in range(12)]
    rows = [(500 - k, text) for k, text in enumerate(chain)]
    rows += [(600 + 10 * k + n, edited(chain[k], [113 + n])) for k in (0, 9) for n in range(5)]
    rows += [(700, edited(prose(4, 120), range(0, 120, 12))), (701, edited(prose(4, 120), range(0, 120, 12))), (702, prose(5))]
    expected = components_by_hand(rows)
    for size in (250, 600, 1500):
        monkeypatch.setattr(nd, "CHUNK_SHINGLES", size)
        got = {r.doc_id: r.component_id for r in nd.near_duplicates(frame(spark, rows)).collect()}
        assert got == expected


def test_odd_rows(spark):
    got = nd.near_duplicates(odd_documents(spark)).collect()
    assert len(got) == 10 and all(r.kept for r in got)
    assert {r.component_id for r in got if r.doc_id is None} == {None}
    assert {r.n_shingles for r in got if r.doc_id in (1, 2, 3)} == {0}
    assert nd.near_duplicates(no_documents(spark)).count() == 0


def test_one_of_each_keeps_all_columns(spark):
    docs = frame(spark, [(1, prose(1)), (2, prose(1)), (3, prose(2)), (None, prose(1))])
    kept = nd.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [1, 3]


def test_one_of_each_tells_rows_apart_without_ids(spark):
    rows = [(None, prose(1)), (None, prose(1)), (None, edited(prose(1), [3])), (5, prose(2)), (5, prose(2)), (5, prose(3)), (9, prose(3)), (2, prose(4))]
    kept = sorted((r.doc_id or 0, r.text) for r in nd.one_of_each(frame(spark, rows)).collect())
    assert len(kept) == 4 and kept[0][0] == 0
    assert kept[1:] == sorted([(2, prose(4)), (5, prose(2)), (5, prose(3))])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 140)}}
