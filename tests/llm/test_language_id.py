from pyspark.sql import functions as F

from ashpanel.llm.language_id import PhraseTable, document_languages, fit, identify, suffix_automaton


def test_automaton_knows_exactly_the_substrings():
    data = [ord(c) for c in "abcbcabcab"]
    moves = suffix_automaton(data)

    def known(text):
        state = 0
        for c in text:
            if ord(c) not in moves[state]:
                return False
            state = moves[state][ord(c)]
        return True

    text = "abcbcabcab"
    parts = {text[i:j] for i in range(len(text)) for j in range(i, len(text) + 1)}
    assert all(known(p) for p in parts)
    assert not any(known(p) for p in ["aa", "bb", "cbcbc", "abcbcabcabc"])


def plain_phrases(sample, text):
    """Greedy longest phrases of text that occur in sample; an unknown letter is one phrase."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_equal_a_plain_parse():
    table = PhraseTable({"x": ["the cat sat on the mat"]})
    for text in ["the mat sat", "cat cat cat", "on theat"]:
        cost = table.phrases([text])[0, 0] * len(text) / table.weight[0]
        assert round(cost) == plain_phrases(" the cat sat on the mat ", text)


# made-up texts
def test_odd_rows_and_extra_columns(spark):
    labelled = [(i, "the dog and the house are in the street", "en", "a") for i in range(3)]
    labelled += [(i, "der Hund und das Haus sind in der Straße", "de", "a") for i in range(3, 6)]
    labelled += [(7, None, "fr", "a"), (8, "text", None, "a"), (None, "text", "en", "a")]
    table = fit(spark.createDataFrame(labelled, "doc_id long, text string, lang string, score string"))
    assert table.languages == ["de", "en"]
    rows = [(1, "THE HOUSE AND THE DOG"), (2, "das Haus und der Hund " * 4000), (3, None), (4, ""), (5, "12 +- 7!"), (1, "THE HOUSE AND THE DOG")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))
    found = [(r.doc_id, r.lang_pred) for r in identify(frame, table).orderBy("doc_id").collect()]
    assert found == [(1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    assert identify(frame.limit(0), table).count() == 0
    unlabelled = fit(frame.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify(frame, unlabelled).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, path).join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
