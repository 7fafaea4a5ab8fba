from costline.llm.decontaminate import benchmark_leaks, find_benchmark_leaks

# A question made up for the test.
ITEM = "The farmer Anna sold 12 baskets for 3.50 dollars each before Anna walked the long road home to her village."


def test_finds_exchanged_values(spark, odd_texts):
    changed = ITEM.replace("Anna", "Boris").replace("12", "7").replace("3.50", "1,250")
    mixed = ITEM.replace("Anna", "Boris", 1)
    texts = [f"Intro text here. {ITEM} And more.", f"So {changed.upper().lower()}", f"x\n{changed}", f"Well. {mixed}",
             "The farmer sold baskets before the road home.", ITEM, ITEM]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, *odd_texts])], "doc_id long, text string, item int")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    for block in (1 << 21, 7):
        got = {(r.doc_id, r.item_id): r.exact for r in find_benchmark_leaks(docs, items, block_windows=block).collect()}
        assert {k: v for k, v in got.items() if k[0] != 1} == {(0, 1): True, (2, 1): False, (3, 1): False, (5, 1): True, (6, 1): True}
    assert find_benchmark_leaks(docs.limit(0), items).count() == 0
    assert find_benchmark_leaks(docs, items.limit(0)).count() == 0


def test_finds_every_passage_in_the_table_and_no_others(spark, sf_mid):
    plain = lambda t: " ".join((t or "").lower().split())
    items = [(r.item_id, plain(r.text)) for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()]
    docs = [(r.doc_id, plain(r.text)) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()]
    want = {i for i, text in docs if any(item in text for _, item in items)}
    assert want and {r.doc_id for r in benchmark_leaks(spark, sf_mid).collect()} == want


def leaks(spark, texts, questions):
    """(text number, question number): exact, of what is found."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.exact for r in find_benchmark_leaks(docs, items).collect()}


def test_finds_new_names_at_the_start_of_sentences(spark):
    # Questions made up for the test.
    question = "Tom has 3 apples. Ann has 5 apples. Tom eats 2. How many apples are left?"
    changed = "Bob has 14 apples. Sue has 6 apples. Bob eats 9. How many apples are left?"
    other = "Bob sold 14 pears. Sue bought a car. How many people were there?"
    assert leaks(spark, [changed, other], [question]) == {(0, 0): False}


def test_finds_copies_of_items_that_are_short_or_mostly_placeholders(spark):
    # Questions made up for the test.
    questions = ["What is 12 + 7 * 3 - 4?", "Compute 17 + 25 - 8 + 3 * 6.", "Who Wrote The Novel War And Peace?", "Define entropy."]
    texts = [f"Some text before. {q} And some after." for q in questions]
    others = ["What is 12 + 7 * 3 - 5?", "Who Wrote The Novel War And Piece?", "Define it: entropy."]
    assert leaks(spark, [*texts, *others], questions) == {(i, i): True for i in range(4)}


def test_inconsistent_values_cost_only_their_own_windows(spark):
    # Questions made up for the test.
    question = "In the yard Tom has 2 dogs and 2 cats. How many animals live in the yard of the old house?"
    changed = question.replace("Tom", "Bob").replace("2 dogs", "3 dogs").replace("2 cats", "5 cats")
    assert leaks(spark, [question, changed], [question]) == {(0, 0): True, (1, 0): False}


def test_few_words_are_told_apart_from_leaks(spark):
    docs = spark.createDataFrame([(1, "Oh yes we do like the sea"), (2, "Paris in May"), (3, "We say: how tall is it? Very.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "Paris"), (3, "How tall is it?")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.short for r in find_benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 2): True, (3, 3): False}
