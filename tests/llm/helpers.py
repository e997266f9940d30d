from pyspark.sql import functions as F


def documents(spark, rows, **more):
    """Rows of doc_id and text with language, source and length, and constant columns of any name."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.length("text").cast("long")})
    return docs.withColumns({name: F.lit(value) for name, value in more.items()})


def components(ids, links):
    """Smallest id reachable from each id, the slow way."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found
