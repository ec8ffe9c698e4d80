"""What people write about: topics found in the text of stored mail, month by month."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions.calendar import wall_clock
from mailyard.operators.mixtures import learn_topics
from mailyard.operators.search import body_texts
from mailyard.operators.transforms import parse_messages
from mailyard.session import stored

TOPICS = "topic int, words array<string>, month date, messages double, share double"
# Lines of an earlier message and the headers that mail programs put above it.
QUOTED = r"(?m)^[ \t]*(?:>.*|(?:From|To|Cc|Bcc|Sent|Date|Subject):.*|-+ ?(?:Original Message|Forwarded by).*)$"


def topic_words(mails: DataFrame) -> DataFrame:
    """(id, words): the telling words of each raw mail's own text, in lower case.

    Words have three letters or more and aren't among the most common English ones. Quoted
    lines are left out, so that a topic doesn't grow with every answer.
    """
    own = F.regexp_replace("text", QUOTED, " ")
    words = F.regexp_extract_all(F.lower(own), F.lit(r"(?<![\p{L}\p{Nd}@.])\p{L}{3,30}(?![\p{L}\p{Nd}@])"), 0)
    split = body_texts(mails).select("id", words.alias("found"))
    common = StopWordsRemover.loadDefaultStopWords("english")
    return StopWordsRemover(inputCol="found", outputCol="words", stopWords=common).transform(split).select("id", "words")


def mail_topics(mails: DataFrame, topics: int = 12, vocabulary: int = 20_000, rounds: int = 30,
                shown_words: int = 8, seed: int = 7) -> DataFrame:
    """(topic, words, month, messages, share): how much of each month's mail is about each topic.

    Topics are learned from all messages (latent Dirichlet allocation) over the ``vocabulary``
    words that most messages have; words in more than half of them tell nothing and are left
    out. A message counts toward several topics in parts that sum to 1. ``share`` is a topic's
    part of the month's messages. Undated messages shape the topics but belong to no month, and
    messages without any telling word are not counted.
    """
    texts = stored(topic_words(mails).where(F.size("words") > 0), "topic_words")
    total = texts.count()
    spread = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # At most ``vocabulary`` words reach the driver, whatever the amount of mail.
    known = [r.word for r in spread.where((F.col("n") >= 2) & (F.col("n") <= max(total / 2, 2)))
             .orderBy(F.col("n").desc(), "word").limit(vocabulary).collect()]
    if not known:
        return mails.sparkSession.createDataFrame([], TOPICS)
    vectors = CountVectorizerModel.from_vocabulary(known, inputCol="words", outputCol="features").transform(texts)
    counts = vectors.select("id", F.unwrap_udt("features").alias("v")).select(
        "id", F.col("v.indices").alias("words"), F.col("v.values").alias("counts")).where(F.size("words") > 0)
    weights, parts = learn_topics(counts, len(known), topics, rounds, seed)
    labels = mails.sparkSession.createDataFrame(
        [(topic, [known[i] for i in np.argsort(-column, kind="stable")[:shown_words]])
         for topic, column in enumerate(weights.T)], "topic int, words array<string>")
    dates = parse_messages(mails).where("sent_at is not null").select(
        "id", F.to_date(F.date_trunc("month", wall_clock(F.col("sent_at")))).alias("month"))
    monthly = parts.join(dates, "id").select("month", F.posexplode("parts").alias("topic", "part")).groupBy("topic", "month").agg(
        F.sum("part").alias("messages"))
    months = monthly.groupBy("month").agg(F.sum("messages").alias("all"))
    return monthly.join(months, "month").join(labels, "topic").select(
        "topic", "words", "month", "messages", (F.col("messages") / F.col("all")).alias("share"))
