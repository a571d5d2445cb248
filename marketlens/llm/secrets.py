"""Finding credentials, also those whose parts only mean something together.

Some patterns are enough by themselves: a value assigned to a password-like name,
a cloud access identifier, a long run of hex digits. Others are weak: a random-looking
token is a secret only where the identifier it belongs to stands nearby. The parts of
such credentials (identifiers, users, endpoints, tokens) are therefore joined by the
distance between them. A scope never reaches beyond its text, so this interval join
sweeps over the sorted parts within each row, once in each direction, and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import filled

#: Value assigned to a name that promises a secret; the second group is the value.
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Each kind's pattern, in the order in which spans of equal start are listed.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
#: Every match of a kind holds one of these, case aside. Looking for them first spares most texts the pattern.
HINTS = {"assign": ("passw", "secret", "token", "api_key", "apikey"), "access": ("akia",),
         "user": ("user", "client", "account", "login")}
#: The fewest characters of an assigned value.
MIN_VALUE = 6
#: Parts of a credential that are weak alone: whose it is, where it opens, and the random-looking token itself.
PARTS = {
    "access": KINDS["access"],
    "user": r"""(?i:user(?:name)?|client_?id|account(?:_?name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "endpoint": r"""(?i:https?|ftp|jdbc:\w+|mongodb|redis|amqps?)://[^\s"'<>]+|(?i:host|endpoint(?:_?suffix)?|bucket)["']?\x20*[:=]\x20*["']?[^\s"'<>]{3,}""",
    "linked": r"(?<![A-Za-z0-9+/_-])(?!AKIA)(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?",
}
SPAN = "struct<kind:string,rank:int,start:long,end:long>"
#: Elements that are handled together, so that growing a result copies few of them.
BLOCK = 256
CUT = "struct<from:long,to:long>"


def _literal(pattern: str) -> str:
    return "r\"" + pattern.replace('"', r"\x22") + "\""


def hinted(folded: str, *kinds: str) -> str:
    """Whether a text in lower case can hold a match of one of the kinds."""
    return "(" + " or ".join(f"contains({folded}, '{h}')" for k in kinds for h in HINTS[k]) + ")"


def _blocks(items: str) -> str:
    """The array ``items`` cut into arrays of up to BLOCK elements; an empty one gives one empty block."""
    return f"transform(sequence(0, cast((size({items}) - 1) div {BLOCK} as int)), b -> slice({items}, b * {BLOCK} + 1, {BLOCK}))"


def running(items: str, start: str, step: str, value: str, of: str) -> str:
    """An array of what a fold over ``items`` gives on its way.

    The state ``s.at`` begins as ``start`` and becomes ``step`` after each element ``x``, for which
    ``value`` gives an array (of type ``of``) of results. Results are gathered in blocks: appending
    each to one array would copy all earlier ones.
    """
    return f"""transform(array({items}), i -> aggregate({_blocks("i")},
        struct({start} as at, cast(array() as array<array<{of}>>) as done),
        (a, block) -> aggregate(block, struct(a.at as at, cast(array() as array<{of}>) as out),
            (s, x) -> struct({step} as at, concat(s.out, {value}) as out),
            s -> struct(s.at as at, concat(a.done, array(s.out)) as done)),
        a -> flatten(a.done)))[0]"""


def _none(of: str = SPAN) -> str:
    return f"cast(array() as array<{of}>)"


def spans_of(text: str, kind: str, pattern: str, rank: int, keep: str = "true") -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as an array of spans in code points.

    Positions follow from the lengths of the matches and of what lies between them. ``keep`` is a
    condition on the match ``x.`1```.
    """
    p = _literal(pattern)
    spans = running(
        f"arrays_zip(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0))", "0L",
        "s.at + length(x.`0`) + coalesce(length(x.`1`), 0)",
        f"""if(x.`1` is not null and {keep}, array(struct('{kind}' as kind, {rank} as rank, s.at + length(x.`0`) as start,
                                                   s.at + length(x.`0`) + length(x.`1`) as end)), {_none()})""", SPAN)
    return F.expr(f"if({text} rlike {p}, {spans}, {_none()})")


def base_spans(text: str, folded: str) -> Column:
    """All spans that are secrets by themselves; ``folded`` is the text in lower case."""
    keep = {"assign": f"length(regexp_extract(x.`1`, {_literal(ASSIGN)}, 2)) >= {MIN_VALUE}"}
    found = {kind: spans_of(text, kind, p, i, keep.get(kind, "true")) for i, (kind, p) in enumerate(KINDS.items())}
    return F.concat(*(F.when(F.expr(hinted(folded, k)), v).otherwise(F.expr(_none())) if k in HINTS else v
                      for k, v in found.items()))


def linked_spans(parts: str, base: str, scope: int) -> str:
    """The tokens of ``parts`` that belong to a credential, and that no span of ``base`` touches.

    A sweep from the left tells each token where the last part of each role started and how far base
    spans reach; one from the right tells where the next ones start.
    """
    roles = ("access", "user", "endpoint")
    place = f"struct<{','.join(f'{r}:long' for r in (*roles, 'base'))}>"
    event = "struct<start:long,end:long,role:string"
    events = ", ".join(f"transform({spans}, p -> struct(p.start as start, p.end as end, '{role}' as role))"
                       for role, spans in [*((r, f"{parts}.{r}") for r in (*roles, "linked")), ("base", base)])

    def at(value: int) -> str:
        return f"cast(struct({', '.join([f'{value}L'] * (len(roles) + 1))}) as {place})"

    def step(reach: str) -> str:
        latest = [f"if(x.role = '{r}', x.start, s.at.{r}) as {r}" for r in roles]
        return f"struct({', '.join(latest)}, if(x.role = 'base', {reach}, s.at.base) as base)"

    def near(role: str) -> str:
        return f"(x.start - x.before.{role} <= {scope} or s.at.{role} - x.start <= {scope})"

    before = running(f"array_sort(concat({events}))", at(-scope - 1), step("greatest(s.at.base, x.end)"),
                     "array(struct(x.start as start, x.end as end, x.role as role, s.at as before))", f"{event},before:{place}>")
    return running(f"reverse({before})", at(1 << 62), step("x.start"), f"""
        if(x.role = 'linked' and ({near("access")} or ({near("user")} and {near("endpoint")}))
           and x.before.base <= x.start and s.at.base >= x.end,
           array(struct('linked' as kind, {len(KINDS)} as rank, x.start as start, x.end as end)), {_none()})""", SPAN)


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, by start, then kind, comma-joined."""
    return F.expr(f"""array_join(transform(
        array_sort(transform({spans}, s -> struct(s.start as start, s.rank as rank, s.end as end, s.kind as kind))),
        s -> concat_ws(':', s.kind, s.start, s.end)), ',')""")


def with_spans(docs: DataFrame, text: Column, scope: int = 400) -> DataFrame:
    """``docs`` with a struct ``_found`` of text (null as empty), base and linked (arrays of spans).

    Base spans are secrets by themselves. A linked span is a random-looking token joined to
    the parts of its text that start at most ``scope`` code points away: it counts when an
    access identifier is among them, or a user as well as an endpoint, and when no base span
    covers it. Texts that name no owner are not searched for tokens.
    """
    t = "_found.text"
    parts = F.struct(*(spans_of(t, k, p, len(KINDS)).alias(k) for k, p in PARTS.items()))
    owned = (F.expr(hinted("_found.folded", "access", "user")) & F.col(t).rlike(f"{PARTS['access']}|{PARTS['user']}")
             & F.col(t).rlike(PARTS["linked"]))

    return (docs.withColumn("_found", F.struct(filled(text).alias("text"), F.lower(filled(text)).alias("folded")))
            .withColumn("_found", F.struct(t, base_spans(t, "_found.folded").alias("base"), F.when(owned, parts).alias("parts")))
            .withColumn("_found", F.struct(t, "_found.base", F.expr(f"""
                if(size(_found.parts.linked) > 0, {linked_spans("_found.parts", "_found.base", scope)}, {_none()})""").alias("linked"))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 400) -> DataFrame:
    """The secrets of every text: one row per input row.

    Returns doc_id, n_assign, n_access, n_hex (spans of each kind), base_sha256 (digest of
    the listed base spans), spans (all spans, linked ones too, as ``kind:start:end`` in code
    points, end exclusive) and n_linked. Null texts are empty; a text without secrets has
    zeros and an empty list.
    """
    rows = with_spans(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("_text")),
                      F.col("_text"), scope)
    counts = [F.expr(f"cast(size(filter(_found.base, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS]
    return rows.select(
        "doc_id", *counts, F.sha2(_listed("_found.base"), 256).alias("base_sha256"),
        _listed("concat(_found.base, _found.linked)").alias("spans"), F.size("_found.linked").cast("long").alias("n_linked"))


def redact_secrets(docs: DataFrame, text_col: str = "text", scope: int = 400) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``[secret]``; overlapping spans become one.

    All columns stay as they are, and so do texts without secrets, null ones too.
    """
    # What lies between secrets, as (from, to); each piece is cut from its block's part of the text.
    cuts = running("array_sort(transform(concat(_found.base, _found.linked), s -> struct(s.start, s.end)))", "0L",
                   "greatest(s.at, x.end)", f"if(x.start >= s.at, array(struct(s.at as from, x.start as to)), {_none(CUT)})", CUT)
    clean = F.expr(f"""concat(
        array_join(flatten(transform({_blocks("_cuts")}, c -> transform(
            array(substring(_found.text, cast(c[0].from + 1 as int), cast(element_at(c, -1).to - c[0].from as int))),
            part -> array_join(transform(c, x -> concat(
                substring(part, cast(x.from - c[0].from + 1 as int), cast(x.to - x.from as int)), '[secret]')), '')))), ''),
        substring(_found.text, cast(array_max(concat(_found.base, _found.linked).end) + 1 as int)))""")
    # The columns travel as one, so that none can clash with those made here.
    found = with_spans(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")), F.col("_text"), scope)
    secret = F.size("_found.base") + F.size("_found.linked") > 0
    return (found.withColumn("_cuts", F.when(secret, F.expr(cuts)))
            .withColumn("_text", F.when(secret, clean).otherwise(F.col("_text")))
            .select(*(F.col("_text").alias(c) if c.lower() == text_col.lower() else F.col("_row").getField(c).alias(c)
                      for c in docs.columns)))
