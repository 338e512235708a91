"""Find and redact personal data and credentials, in DataFrame expressions only.

Fixed patterns with checks (e-mail, IPv4, payment card with Luhn, international phone)
are always reported. Beside them, generous generators propose further spans that may be
credentials. Boosted trees score each proposal by its format and by the words around it,
and a threshold calibrated for precision selects those to redact. The trees are fitted on
counts of feature combinations over all documents, with well-known key formats and named
values as the positive class, and run as plain SQL expressions.

A null or empty text has no spans. Repeated rows are treated alike. Other input columns
pass through untouched; result columns replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_root

#: A control character that no pattern matches; it marks where matches begin and end.
MARK = "\x01"
STAND_IN = "\x02"

#: Patterns are written so that a failed start is never retried inside the same run of
#: characters; \G lets a match begin right where the last one ended.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Proposals, which may overlap: a named value of plain characters or a long run of letters
#: and digits holding a digit; a named value that is quoted or has punctuation; a signed token.
PROPOSED = (
    r"(?<![A-Za-z_])[A-Za-z_]{3,}+\x20?[=:]\x20?[\"']?[A-Za-z0-9+/_-]{6,}+[\"']?"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+",
    r"(?<![A-Za-z0-9_.-])[A-Za-z_][A-Za-z0-9_.-]{2,}+[\"']?+\x20?[=:]\x20?"
    r"(?:\"[^\"\n]{4,}+\"|'[^'\n]{4,}+'|[\"']?[^\s\"']{6,}(?<![.,;:)\]}]))",
    r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{5,}+(?:\.[A-Za-z0-9_-]++)++",
)
#: Every match holds a match of these cheap patterns; texts without one are passed over.
GATES = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "secret": "[=:]|[0-9]|eyJ"}
#: What counts as a credential when the trees are fitted.
KNOWN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,}"
    r"|eyJ[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++){2,}+"
    r"|[A-Za-z0-9_.-]*(?i:password|passwd|secret|token|(?:api|access|secret|private)[_-]?key)[\"']?\x20?[=:].*)$"
)
NAME = r"^[A-Za-z_][A-Za-z0-9_.-]*[\"']?\x20?[=:]"
MIN_PRECISION = 0.95
FEATURES = ["size", "digits", "upper", "lower", "switches", "named", "quoted", "after_name", "line_start"]


def _count(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _luhn(digits: Column) -> Column:
    total = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))),
        F.lit(0),
        lambda s, i: s + F.when(i % 2 == 1, _digit(digits, i)).otherwise(
            2 * _digit(digits, i) - F.when(_digit(digits, i) > 4, 9).otherwise(0)
        ),
    )
    return total % 10 == 0


def _digit(digits: Column, from_right: Column) -> Column:
    return F.ascii(F.substring(digits, -from_right, F.lit(1))) - 48


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15)


def _passes(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches as structs (kind, start, end, value, before), in code points."""
    plain = F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, STAND_IN)).otherwise(text)
    parts = F.split(F.regexp_replace(plain, pattern, f"{MARK}$0{MARK}"), MARK)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
    step = lambda s, part: F.struct(
        (s["at"] + F.length(part)).alias("at"),
        (~s["inside"]).alias("inside"),
        F.when(
            s["inside"],
            F.array_append(
                s["found"],
                F.struct(
                    F.lit(kind).alias("kind"),
                    s["at"].alias("start"),
                    (s["at"] + F.length(part)).alias("end"),
                    part.alias("value"),
                    F.right(s["before"], F.lit(16)).alias("before"),
                ),
            ),
        )
        .otherwise(s["found"])
        .alias("found"),
        part.alias("before"),
    )
    start = F.struct(
        F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"), F.lit("").alias("before")
    )
    return F.when(text.rlike(GATES[kind]), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(none)


def _proposals(text: Column) -> Column:
    return F.concat(*[_spans(text, "secret", pattern) for pattern in PROPOSED])


def _outermost(spans: Column) -> Column:
    """Spans by start, without those that lie inside another one."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s.alias("span"))))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
    add = lambda kept, s: F.when(
        F.coalesce(F.get(kept, F.size(kept) - 1)["end"], F.lit(0)) < s["span"]["end"], F.array_append(kept, s["span"])
    ).otherwise(kept)
    return F.aggregate(ordered, none, add)


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span, as small whole numbers."""
    value = span["value"]
    body = F.regexp_replace(value, NAME + r"\x20?", "")
    share = lambda pattern: F.floor(8 * _count(body, pattern) / F.greatest(F.length(body), F.lit(1))).cast("int")
    return {
        "size": F.least(F.length(body), F.lit(64)),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "lower": share("[a-z]"),
        "switches": F.least(_count(body, r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"), F.lit(15)),
        "named": value.rlike(NAME).cast("int"),
        "quoted": value.rlike(r"[\"']$").cast("int"),
        "after_name": span["before"].rlike(r"(?i)(?:key|token|secret|password|id)\W*$").cast("int"),
        "line_start": ((span["before"] == "") | span["before"].endswith("\n")).cast("int"),
    }


def _tree(node) -> Callable[[Column], Column]:
    """One regression tree as nested conditions over a struct of features."""
    if node.numDescendants() == 0:
        value = float(node.prediction())
        return lambda x: F.lit(value)
    split = node.split()
    name, threshold = FEATURES[split.featureIndex()], float(split.threshold())
    left, right = _tree(node.leftChild()), _tree(node.rightChild())
    return lambda x: F.when(x[name] <= threshold, left(x)).otherwise(right(x))


def fit_redactor(documents: DataFrame, text_column: str = "text") -> Callable[[Column], Column]:
    """Fit trees and threshold on the proposals of all documents.

    Returns the condition, over a struct of features, that selects the spans to redact: known
    credentials, and those whose score reaches the lowest value from which the known ones make
    up ``MIN_PRECISION`` of the proposals. Where there are not proposals of both classes, only
    known credentials are selected.
    The features are small whole numbers, so the counts the trees see stay few however
    many documents there are."""
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = documents.select(F.explode(_proposals(text)).alias("s"))
    known = F.col("s")["value"].rlike(KNOWN).cast("double")
    counts = (
        spans.select(*[c.alias(n) for n, c in _features(F.col("s")).items()], known.alias("label"))
        .groupBy(*FEATURES, "label")
        .agg(F.count("*").cast("double").alias("weight"))
        .coalesce(1)
        .checkpoint()
    )
    if counts.select("label").distinct().count() < 2:
        return lambda x: x["known"]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counts)
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, weightCol="weight", seed=7).fit(rows)
    trees = [(float(w), _tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)]

    def score(x: Column) -> Column:
        """Probability that a proposal is a credential."""
        margin = reduce(lambda a, b: a + b, [weight * tree(x) for weight, tree in trees])
        return F.round(1 / (1 + F.exp(-2 * margin)), 3)

    by_score = (
        counts.select(F.struct(*FEATURES).alias("x"), "label", "weight")
        .groupBy(score(F.col("x")).alias("score"))
        .agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("hits"))
        .orderBy(F.desc("score"))
        .collect()
    )
    threshold, n, hits = None, 0.0, 0.0
    for row in by_score:
        n, hits = n + row.n, hits + row.hits
        if hits >= MIN_PRECISION * n:
            threshold = row.score
    return lambda x: x["known"] if threshold is None else x["known"] | (score(x) >= threshold)


def find_personal_data(
    documents: DataFrame, selects: Callable[[Column], Column] | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``: structs (kind, start, end, value, before) by kind as listed in
    ``BASE``, then credentials, each by start; ``base_spans`` has the first four kinds.
    ``selects`` comes from ``fit_redactor``; without it no proposal is selected. A credential
    may overlap the other kinds; one that lies inside another span is covered by it."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [F.filter(_spans(text, kind, pattern), _passes(kind)) for kind, pattern in BASE.items()]
    documents = documents.withColumn("base_spans", F.concat(*found))
    if selects is None:
        return documents.withColumn("spans", F.col("base_spans"))
    free = lambda s: ~F.exists("base_spans", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))
    scored = F.transform(
        F.filter(_proposals(text), free),
        lambda s: F.struct(s.alias("span"), F.struct(*[c.alias(n) for n, c in _features(s).items()], s["value"].rlike(KNOWN).alias("known")).alias("x")),
    )
    chosen = F.transform(F.filter(scored, lambda p: selects(p["x"])), lambda p: p["span"])
    return documents.withColumn("spans", F.concat("base_spans", _outermost(chosen)))


def digest(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Of spans that overlap, the
    first names the whole run."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    whole = lambda kind, start, end: F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))

    def join(runs, s):
        last = F.get(runs, F.size(runs) - 1)
        merged = F.array_append(
            F.slice(runs, F.lit(1), F.greatest(F.size(runs) - 1, F.lit(0))),
            whole(last["kind"], last["start"], F.greatest(last["end"], s["end"])),
        )
        return F.when((F.size(runs) > 0) & (s["start"] < last["end"]), merged).otherwise(
            F.array_append(runs, whole(s["kind"], s["start"], s["end"]))
        )

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    runs = F.aggregate(ordered, none, join)
    piece = lambda r, i: F.concat(
        F.substring(text, F.coalesce(F.get(runs, i - 1)["end"], F.lit(0)) + 1, r["start"] - F.coalesce(F.get(runs, i - 1)["end"], F.lit(0))),
        F.lit("<"), F.upper(r["kind"]), F.lit(">"),
    )
    tail = F.substring(text, F.coalesce(F.get(runs, F.size(runs) - 1)["end"], F.lit(0)) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(runs, piece), ""), tail)).otherwise(text)
