"""Personal data and secrets in texts: fixed formats, and identifiers learned from their contexts.

E-mail and IP addresses, card and phone numbers have formats to search for.
Other identifiers (keys, tokens, account numbers) are found by bootstrapping.
Texts name many values, as in ``token = "..."``, ``account: ...`` or ``my account
number is ...``.  Each such mention links a pattern (the name and what follows it)
to an instance (the value).  Known identifiers are the seeds; a pattern whose
instances are mostly known is trusted, and its other instances become known in
turn.  A value counts as an identifier only where a trusted pattern names it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sesong.llm.columns import with_computed
from sesong.llm.storage import broadcast_if_small, checkpointed

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin at the first digit of a run; saying so keeps long runs of digits cheap.
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
VALUE = re.compile(r"[=:#]\s{0,2}[\"']?([A-Za-z0-9+][^\s\"',;<>|]{5,}+)")
NAME = re.compile(r"([^\W\d_][\w-]{1,30})[\"']?\s{0,2}$")
# In running text a verb links name and value; ordinary words are no values there.
SAID = re.compile(r" (?:is|was) ([A-Za-z0-9+](?=\S{0,60}[0-9])[^\s\"',;<>|]{5,}+)")
SEED_SECRET = re.compile(r"(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}")
# Social security numbers and access key ids are known by their form alone.
FORMED_SECRET = re.compile(r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|A[KS]IA[0-9A-Z]{16})(?![\w-])")
#: Names whose values are secret from the start, if they hold a digit.
SECRET_NAMES = frozenset(("password", "passwd", "passphrase", "pwd"))
#: Names of checksums and versions, which look like keys but tell nobody's secrets.
PUBLIC_NAMES = re.compile(r"(?:.*[_-])?(?:md5|sha-?[0-9]+|crc32|checksum|digest|hash|etag|commit|revision|rev|tree|parent|build|version|release|uuid|guid)(?:sum)?")

DIGIT = re.compile("[0-9]")

SPAN = "struct<kind: string, start: long, end: long>"
MENTION = "struct<pattern: string, instance: string, kind: string, start: long, end: long>"


def _emails(text: str):
    at, free = text.find("@"), 0
    while at >= 0:
        if found := DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, found.end()
                free = found.end()
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the personal data with a fixed format, by kind and start.

    Matches of one kind never overlap; what fails a kind's check is left out."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def find_mentions(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The named values of a text, with their kind where it is known from the start."""
    mentions = [{"pattern": "", "instance": m[0], "kind": "secret", "start": m.start(), "end": m.end()} for m in FORMED_SECRET.finditer(text)]
    for values in (VALUE, SAID):
        for m in values.finditer(text):
            name = NAME.search(text, max(0, m.start() - 36), m.start())
            if not name or PUBLIC_NAMES.fullmatch(name[1].lower()):
                continue
            value = m[1].rstrip(".)]}!?*&%$#:=")
            start, end = m.start(1), m.start(1) + len(value)
            kind = next((k for k, a, b in spans if a <= start and end <= b), None)
            if kind is None and (SEED_SECRET.fullmatch(value) or name[1].lower() in SECRET_NAMES and DIGIT.search(value)):
                kind = "secret"
            link = "is" if values is SAID else text[m.start()]
            mentions.append({"pattern": f"{name[1].lower()} {link}", "instance": value, "kind": kind, "start": start, "end": end})
    return mentions


def text_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """One number for a document's id and text, so that rows that share an id stay apart."""
    return F.xxhash64(doc_id, text)


def scan_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``spans`` (``find_spans``) and ``mentions`` (``find_mentions``) of each whole text."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    fields = f"spans array<{SPAN}>, mentions array<{MENTION}>"
    span_type, mention_type = (to_arrow_type(f.dataType) for f in StructType.fromDDL(fields))

    def compute(column):
        spans, mentions = [], []
        for value in column:
            value = value.as_py() or ""
            found = find_spans(value)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            mentions.append(find_mentions(value, found))
        return [pa.array(spans, span_type), pa.array(mentions, mention_type)]

    return with_computed(docs, text, fields, compute, keep)


def learn_instances(mentions: DataFrame, trust: float = 0.8, support: int = 3) -> DataFrame:
    """``pattern``, ``instance`` and ``kind`` of the values known from the start and of those that trusted patterns reveal.

    In each round a pattern's confidence is the share of its distinct instances
    that are known to be of one kind.  With a confidence of ``trust`` and at
    least ``support`` known instances it passes its kind on to its other
    instances.  Unknown values without a digit are ordinary words; they neither
    count nor become known.  The rounds end when one finds nothing new."""
    edges = checkpointed(mentions.groupBy("pattern", "instance").agg(F.min("kind").alias("seed")))
    known = checkpointed(edges.filter("seed is not null").groupBy("instance").agg(F.min("seed").alias("kind")))
    before, size = 0, known.count()
    revealed = edges.filter("seed is not null").select("pattern", "instance", F.col("seed").alias("kind"))
    if not size:
        return revealed
    while size > before:
        linked = edges.join(known, "instance", "left").filter(F.col("kind").isNotNull() | F.col("instance").rlike("[0-9]"))
        totals = linked.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        best = totals.groupBy("pattern").agg(
            F.sum("n").alias("instances"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("best"))
        patterns = best.filter((F.col("best.n") >= support) & (F.col("best.n") >= trust * F.col("instances"))).select(
            "pattern", F.col("best.kind").alias("kind"), (F.col("best.n") / F.col("instances")).alias("confidence"))
        found = (edges.filter(F.col("instance").rlike("[0-9]")).join(patterns, "pattern")
                 .groupBy("instance").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
                 .join(known, "instance", "left_anti"))
        known = checkpointed(known.union(found))
        before, size = size, known.count()
    trusted = edges.filter(F.col("seed").isNull() & F.col("instance").rlike("[0-9]")).join(patterns, "pattern")
    return revealed.union(trusted.select("pattern", "instance", "kind"))


def learned_spans(scanned: DataFrame) -> DataFrame:
    """``text_key`` and ``learned``, the spans that the patterns of all documents reveal in each of them.

    ``scanned`` holds ``text_key``, ``spans`` and ``mentions``.  Values inside a
    span of fixed format are left out, since that span covers them."""
    mentions = scanned.select("text_key", "spans", F.explode("mentions").alias("m")).select("text_key", "spans", "m.*")
    instances = learn_instances(mentions).withColumnRenamed("kind", "learned_kind")
    covered = F.exists("spans", lambda s: (s["start"] <= F.col("start")) & (F.col("end") <= s["end"]))
    return (mentions.filter(~covered).join(instances, ["pattern", "instance"])
            .groupBy("text_key").agg(F.collect_set(F.struct(F.col("learned_kind").alias("kind"), "start", "end"))
                                     .alias("learned")))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``spans`` (fixed formats) and ``learned`` (by context) for every row of ``docs``.

    Positions count code points, ends are exclusive.  A null text counts as
    empty and has no spans; repeated rows get equal results."""
    keyed = docs.select(doc_id, text, text_key(text, doc_id).alias("text_key"))
    scanned = checkpointed(scan_documents(keyed, text, [doc_id, "text_key"]))
    none = F.array().cast(f"array<{SPAN}>")
    return (scanned.drop("mentions").join(broadcast_if_small(learned_spans(scanned)), "text_key", "left")
            .select(doc_id, "spans", F.coalesce("learned", none).alias("learned")))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; null texts stay null."""
    keyed = docs.select(doc_id, text, text_key(text, doc_id).alias("text_key"))
    learned = learned_spans(checkpointed(scan_documents(keyed, text, ["text_key"])))
    learned = broadcast_if_small(learned.withColumnRenamed("text_key", "_text_key").withColumnRenamed("learned", "_learned"))
    joined = docs.withColumn("_key", text_key(text, doc_id)).join(
        learned, F.col("_key") == F.col("_text_key"), "left").select(*docs.columns, "_learned")
    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            texts = []
            for value, more in zip(batch.column(text), batch.column("_learned")):
                value = value.as_py()
                spans = [] if value is None else find_spans(value)
                spans += [(s["kind"], s["start"], s["end"]) for s in more.as_py() or []]
                texts.append(redact(value, spans) if spans else value)
            yield batch.drop_columns(["_learned"]).set_column(place, text, pa.array(texts, batch.column(text).type))

    return joined.mapInArrow(run, docs.schema)
