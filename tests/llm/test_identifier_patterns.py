from hailstat.llm import identifiers


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: len(r.found.spans) for r in identifiers.find_identifiers(docs).collect()}


def test_discovered_identifiers_make_the_next_pattern(spark):
    """Made-up numbers: full ones teach "dial", short ones after it teach "ring", which then reveals one more."""
    full = [f"dial +1 555 010 {1000 + k} now" for k in range(150)]
    short = [f"{word} 555 010 {2000 + k} now" for k in range(15) for word in ("dial", "ring")]
    got = found(spark, [*full, *short, "ring 555 010 9999 now", "paid 555 010 9999 now", "paid 555 010 9998 now"])
    assert [got[k] for k in range(len(full) + len(short))] == [1] * (len(full) + len(short))
    assert [got[len(full) + len(short) + k] for k in range(3)] == [1, 0, 0]


def test_the_whole_word_before_counts(spark):
    """Made-up numbers after two long words that differ only at their beginning."""
    end = "x" * 60
    texts = [f"a{end} +1 555 010 {1000 + k}" for k in range(12)] + [f"b{end} 555 010 7777", f"a{end} \n 555 010 8888"]
    got = found(spark, texts)
    assert (got[12], got[13]) == (0, 1)
