"""The stages of the corpus pipeline on rows with null, shared and repeated ids, and the source mix block by block."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from fleetlens.llm import source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = "a made up story of {} who walked along the river until the evening came and all the lamps were lit again in town"


def make_docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA)


def left(frame):
    return Counter((r["doc_id"], r["text"]) for r in frame.collect())


def test_languages_are_judged_row_by_row(spark):
    clean = [(None, STORY.format("Ann")), (7, STORY.format("Bob")), (7, STORY.format("Bob"))]
    docs = make_docs(spark, [*clean, (None, "123 !!"), (7, "..."), (8, None), (9, "")])
    assert left(corpus_pipeline.keep_known_languages(spark, docs, "")) == Counter(clean)


def test_one_of_each_group_stays(spark):
    alone = [(None, STORY.format("nobody").replace("river", "hill").replace("town", "vain")[::-1]), (5, "one two three"), (5, "!"), (5, "!")]
    same, near = STORY.format("Cy"), STORY.format("Cy") + " and " + "so on " * 3
    for group in ([(None, same)] * 3, [(5, same)] * 2, [(1, same), (2, same), (None, same)], [(5, same), (6, same), (6, same)]):
        kept = left(corpus_pipeline.keep_one_of_similar(spark, make_docs(spark, alone[:2] + group), ""))
        assert sum(kept.values()) == 3 and all(kept[a] == 1 for a in alone[:2]), (group, near)


def test_leaks_are_judged_row_by_row(spark, scratch_dir):
    item = "which of these made up rivers is the longest one in the whole of the northern province"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    clean = [(None, STORY.format("Di")), (3, STORY.format("Ed")), (3, STORY.format("Ed"))]
    docs = make_docs(spark, [*clean, (None, f"Quiz: {item}"), (3, f"{item}?")])
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)) == Counter(clean)


def test_blocks_of_the_mix_add_up(spark):
    """Every slot holds one run of words of one source, no word is taken more than twice, and small sources meet their target."""
    sizes = {"a": [300], "b": [40, 0, 7, 900, 3], None: [11] * 90}
    rows = [(n, " ".join(["w"] * size), "en", source, 1) for source, found in sizes.items() for n, size in enumerate(found)]
    docs = spark.createDataFrame(rows, SCHEMA)
    placed, sources, blocks = source_mix.plan_mix(docs, block_words=64)
    slots, words = defaultdict(list), Counter()
    for r in blocks.collect():
        slots[r["source"], r["shard"], r["slot"]].append((r["start"] + r["a"], r["start"] + r["b"]))
        words.update((r["source"], r["start"] + k) for k in range(r["a"], r["b"]))
    for runs in slots.values():
        runs.sort()
        assert all(x[1] == y[0] for x, y in zip(runs[:-1], runs[1:], strict=True)) and runs[-1][1] - runs[0][0] <= 64
    assert max(words.values()) <= 2
    for source in sources.collect():
        taken = sum(n for (name, _), n in words.items() if name == source["source"])
        assert source["source_size"] == sum(sizes[source["source"]]) and abs(taken - source["target"]) < 64
    assert sum(r["taken"] for r in source_mix.mix_sizes(docs, block_words=64).collect()) == sum(words.values())
    joins = blocks._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in joins and "BroadcastHashJoin" not in joins
