import re

from pyspark.sql import functions as F

from ashpanel.llm.decontamination import benchmark_leaks, find_leaks, template_words

QUESTION = "A train leaves Rome with 120 people and returns to Rome after 45 minutes with 120 people and two empty wagons behind it."
SHORT = "what is the name of it"


# made-up documents and questions
def test_copies_and_reworded_questions(spark):
    other = QUESTION.replace("Rome", "Oslo").replace("120", "75").replace("45 minutes", "3 hours")
    mixed = QUESTION.replace("120", "75", 1).replace("45", "9")
    rows = [
        (1, "Some text before. " + QUESTION + " And some after."), (2, other), (3, mixed), (4, "A train leaves Rome with 120 people."),
        (5, None), (6, ""), (7, "so WHAT is, the name: of it?"), (8, "word " * 30_000 + QUESTION.lower().replace("rome", "Rome")), (2, other), (None, QUESTION),
    ]
    items = [(1, QUESTION), (2, SHORT), (3, None), (4, ""), (5, "1 2 3 4 5 6 7 8 9 10"), (1, QUESTION), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x")).withColumn("place", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    found = {(r.doc_id, r.item_id, r.reworded) for r in find_leaks(documents, benchmark).collect()}
    assert found == {(1, 1, False), (2, 1, True), (7, 2, False), (8, 1, False)}
    assert find_leaks(documents.limit(0), benchmark).count() == 0
    assert find_leaks(documents, benchmark.limit(0)).count() == 0


# made-up questions
def test_items_with_many_numbers(spark):
    series, primes = "What is the next term: 2, 4, 8, 16, 32, 64, 128, 256, 512", "Which of these numbers is prime: 4, 6, 8, 9, 11, 12"
    rows = [
        (1, f"Some text. {series} and more."), (2, primes), (3, "so compute 12 + 35 * 4 now"), (4, series.replace("2, 4, 8, 16", "3, 5, 9, 17")),
        (5, "What is the next term: 2, 4, 8 and so on, until nothing is left to add"), (6, "compute 13 + 35 * 4"), (7, "1 2 3 4 5 6 7 8 9 10"), (8, "1 2 3 4 5 6 7 8 9 11"),
    ]
    items = [(1, series), (2, primes), (3, "Compute 12 + 35 * 4"), (4, "1 2 3 4 5 6 7 8 9 10")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == {(1, 1, False), (2, 2, False), (3, 3, False), (4, 1, True), (7, 4, False)}


# made-up questions
def test_copies_with_other_capitals(spark):
    short, named = "What is the name of it", "What does a ticket from Rome to Paris cost"
    rows = [
        (1, f"some text. {QUESTION.lower()}"), (2, QUESTION.upper()), (3, QUESTION.lower().replace("120", "75")), (4, f"the quiz asked {short} and more"),
        (5, f"the quiz asked {named.replace('Rome', 'Oslo')}"), (6, f"the quiz asked {named.lower()}"), (7, "the quiz asked Where is the name of it"),
        (8, f"the quiz asked {named.replace('What', 'Whom')}"),
    ]
    items = [(1, QUESTION), (2, short), (3, named)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = {(1, 1, False), (2, 1, False), (3, 1, True), (4, 2, False), (5, 3, True), (6, 3, False)}
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == expected


# made-up questions
def test_short_items_are_whole_lines_and_items_of_all_lengths_are_found(spark):
    items = [(1, "Define entropy."), (2, "Why?"), (3, "Name the largest moon"), (4, "Name the five longest rivers"), (5, "Name the oldest town in the north"), (6, QUESTION), (7, "?!"), (None, "Solve this")]
    rows = [
        (1, "first line\r\n 1. define entropy\nlast line"), (2, "first line\n- Define ENTROPY:\nlast line\n- define entropy"), (3, "we define entropy here"), (4, "why\n\n?!"), (5, "solve this"),
        (6, "so name the largest moon and name the five longest rivers and name the oldest town in the north"), (7, QUESTION), (8, None), (None, "Why?"),
    ]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = {(2, 1), (4, 2), (5, None), (6, 3), (6, 4), (6, 5), (7, 6)}
    assert sorted((r.doc_id, r.item_id or 0) for r in found.collect()) == sorted((d, i or 0) for d, i in expected)


def test_template(spark):
    row = spark.range(1).select(template_words(F.lit("Then Ann Lee ran 3.5 km, not 7miles.")).alias("w")).first()
    assert row.w == ["then", "\x01", "\x01", "ran", "0", "0", "\x02", "not", "0\x02"]


def test_finds_every_verbatim_passage(spark, data_root):
    path = f"{data_root}/sf0.01"

    def words(text):
        return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "

    texts = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()}
    expected = {(d, i) for i, item in items.items() for d, text in texts.items() if len(item) > 2 and item in text}
    assert expected and {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, path).collect()} == expected
