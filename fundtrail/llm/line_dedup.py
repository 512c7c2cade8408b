"""Remove every line that is within a few edits of an earlier line. Uses built-in functions only.

Two lines within ``k`` edits become equal when at most ``k`` units are deleted from each, so the
search is an equi-join of hashed deletion variants (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). A line has a variant per unit, which would be many times the corpus. Steps that
lose no match therefore come first: equal lines are merged, and a line is set aside if it shares no long
stretch, or no nearly equal bag of units, with a different one, for then it can share no variant either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr

from fundtrail.llm import documents
from fundtrail.operators.grouping import aggregate, top_n_per_group
from fundtrail.operators.joins import Lookup
from fundtrail.sources.scratch import materialize

_LINE_KEY = [*documents.KEY_COLUMNS, "line_no"]
_LINE_KEY_STRUCT = f"struct({', '.join(_LINE_KEY)})"
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SEPARATORS = {"word": " ", "character": ""}
_WIDTH_STEP = 4


@dataclass(frozen=True)
class LineMatchSettings:
    """When two lines count as the same.

    An edit inserts, deletes or replaces one ``unit``: a ``"character"``, or a ``"word"`` between single
    spaces. The bound is the same at every length and in every script. White space at the ends of a line
    does not count.
    """

    max_edits: int = 1
    unit: str = "character"

    def __post_init__(self) -> None:
        if self.unit not in _SEPARATORS or self.max_edits < 0:
            raise ValueError(
                f"needs a unit out of {list(_SEPARATORS)} and max_edits >= 0"
            )

    def units(self, line: str) -> str:
        return f"split({line}, '{_SEPARATORS[self.unit]}')"

    def length(self, line: str) -> str:
        """The number of units, found without building them."""
        if self.unit == "character":
            return f"length({line})"
        return f"octet_length({line}) - octet_length(replace({line}, ' ')) + 1"

    def edge(self, line: str, count: str, from_end: bool = False) -> str:
        """The text of the first or the last ``count`` units."""
        if self.unit == "character":
            return f"{'right' if from_end else 'left'}({line}, {count})"
        return f"substring_index({line}, ' ', {'-' if from_end else ''}({count}))"


def dedup_lines(
    docs: DataFrame,
    match: LineMatchSettings = LineMatchSettings(),
    report: str | None = "removed_lines",
) -> DataFrame:
    """Every row, with its ``text`` less the lines that match an earlier line of the input.

    Lines are ordered by document and then by position, so a document's own earlier lines count, and
    so do lines that are removed themselves. The column ``report``, if named, lists the numbers of
    the removed lines, from 0.

    Blank lines and null texts stay, and a text that loses every line becomes empty. Rows that repeat
    an id and a text are one document, and each gets its result. An empty table stays empty. Other
    columns are kept. A line of any length is compared whole; one that shares a long stretch with
    another has about ``length ** max_edits`` variants.
    """
    suspects = _find_candidate_lines(_with_blocking_keys(_explode_lines(docs), match))
    distinct = materialize(
        aggregate(
            suspects,
            _DIGEST_COLUMNS,
            earliest=f"min({_LINE_KEY_STRUCT})",
            has_rival="any(has_rival)",
        )
    )
    rivals = materialize(
        _fetch_lines(docs, distinct.filter("has_rival").select("earliest.*"))
    )
    candidates = materialize(_filter_by_bag_variants(rivals, match)).selectExpr(
        *_LINE_KEY, f"{match.units('line')} AS units"
    )
    near = materialize(
        _verify_pairs(
            find_variant_pairs(candidates, match.max_edits), candidates, match.max_edits
        )
    )

    copies = Lookup(distinct.drop("has_rival"), _DIGEST_COLUMNS).attach(
        suspects, ", ".join(_LINE_KEY), how="inner"
    )
    later = copies.filter(f"{_LINE_KEY_STRUCT} > earliest").select(*_LINE_KEY)
    removed = aggregate(
        later.union(near),
        documents.KEY_COLUMNS,
        removed="sort_array(collect_set(line_no))",
    )

    marked = _join_line_numbers(documents.wrap_rows(docs), removed, "left")
    marked = marked.selectExpr(
        "*", r"if(removed IS NOT NULL, split(row.text, '\n'), NULL) AS lines"
    )
    kept = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at]), '\n')"
    results = {report: coalesce("removed", array())} if report else {}
    return documents.unwrap_rows(
        marked, text=expr(f"if(removed IS NULL, row.text, {kept})"), **results
    )


def _trim_line(line: str) -> str:
    return rf"btrim({line}, ' \t\r\u000B\u000C')"


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its place and a 128-bit digest."""
    return (
        documents.texts(docs)
        .selectExpr(
            *documents.KEY_COLUMNS, r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        .selectExpr(*_LINE_KEY, f"{_trim_line('line')} AS line")
        .filter("line != ''")
        .selectExpr("*", "xxhash64(line) AS digest_a", "xxhash64(1, line) AS digest_b")
    )


def _with_blocking_keys(lines: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Add ``keys``, of which two lines within the bound share at least one, and equal lines all.

    Of ``k + 1`` stretches of equal width, ``k`` edits leave some stretch ``i`` whole with exactly
    ``i`` edits before it. That moves it by at most ``i``, or not at all from the end if it is the
    last. The width follows the shorter line, so a line also uses that of its shortest partner.
    """
    edits = match.max_edits

    def width(length: str) -> str:
        most = f"CAST(greatest({length}, 0) DIV {edits + 1} AS INT)"
        return f"if({most} < {_WIDTH_STEP}, {most}, {most} - {most} % {_WIDTH_STEP})"

    def keys(size: str) -> str:
        stretches = [
            (0, match.edge("line", size)),
            (edits, match.edge("line", size, from_end=True)),
        ]
        for i in range(1, edits):
            ends = (
                match.edge("line", f"{i + 1} * {size} + {shift}")
                for shift in range(-i, i + 1)
            )
            stretches += [
                (i, match.edge(up_to_end, size, from_end=True)) for up_to_end in ends
            ]
        return f"array({', '.join(f'xxhash64({i}, {stretch})' for i, stretch in stretches)})"

    chosen = f"""CASE WHEN {edits} = 0 THEN array(digest_a)
                      WHEN own = shorter THEN {keys("own")} ELSE concat({keys("own")}, {keys("shorter")}) END"""
    return (
        lines.selectExpr("*", f"{match.length('line')} AS length")
        .selectExpr(
            "*", f"{width('length')} AS own", f"{width(f'length - {edits}')} AS shorter"
        )
        .selectExpr("*", f"{chosen} AS keys")
    )


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    """The place and digest of each line that shares a key. ``has_rival`` if it does so with a different line."""
    stored = materialize(lines.select(*_LINE_KEY, *_DIGEST_COLUMNS, "keys"))
    keyed = stored.selectExpr(
        *_LINE_KEY, *_DIGEST_COLUMNS, "posexplode(keys) AS (key_no, key)"
    )
    holders = aggregate(
        keyed, ["key"], holders="count(*)", has_rival="min(digest_a) < max(digest_a)"
    )
    shared = Lookup(materialize(holders.filter("holders > 1").drop("holders")), ["key"])
    sharing = shared.attach(keyed, ", ".join(_LINE_KEY), how="inner")
    return materialize(
        sharing.filter("has_rival OR key_no = 0").select(
            *_LINE_KEY, *_DIGEST_COLUMNS, "has_rival"
        )
    )


def _join_line_numbers(texts: DataFrame, numbers: DataFrame, how: str) -> DataFrame:
    """Join a list of line numbers to each document. The lists are hashed, so texts are neither sorted nor spilled."""
    return texts.join(numbers.hint("shuffle_hash"), documents.KEY_COLUMNS, how)


def _filter_duplicate_keys(rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs more than once. Keys are counted before the shuffle, and hot ones salted."""
    repeated = materialize(
        rows.groupBy("key").count().filter("count > 1").select("key")
    )
    return Lookup(repeated, ["key"]).attach(rows, ", ".join(_LINE_KEY), how="left_semi")


def _fetch_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Fetch the lines at some places. Only now does any text cross the network."""
    wanted = aggregate(places, documents.KEY_COLUMNS, wanted="collect_set(line_no)")
    found = top_n_per_group(
        _join_line_numbers(documents.texts(docs), wanted, "inner"),
        documents.KEY_COLUMNS,
        "doc_order",
        1,
    )
    lines = found.selectExpr(
        *documents.KEY_COLUMNS, "wanted", r"split(text, '\n') AS lines"
    )
    lines = lines.selectExpr("*", "explode(wanted) AS line_no")
    return lines.selectExpr(*_LINE_KEY, f"{_trim_line('lines[line_no]')} AS line")


def _filter_by_bag_variants(lines: DataFrame, match: LineMatchSettings) -> DataFrame:
    """The lines that share a variant with another if the order of the units is ignored.

    A bag hashes to the sum of its units' hashes, so it has a variant per distinct unit, not per position.
    """
    bags = lines.selectExpr(
        *_LINE_KEY, f"transform({match.units('line')}, unit -> hash(unit)) AS hashes"
    ).selectExpr(
        *_LINE_KEY,
        "aggregate(hashes, 0L, (total, unit) -> total + unit) AS key",
        "array_append(array_distinct(hashes), 0) AS choices",
    )
    for _ in range(match.max_edits):
        bags = bags.selectExpr("*", "posexplode_outer(choices) AS (at, deleted)")
        bags = bags.selectExpr(
            *_LINE_KEY,
            "key - deleted AS key",
            "slice(choices, at + 1, size(choices)) AS choices",
        )
    return lines.join(
        _filter_duplicate_keys(materialize(bags.drop("choices"))),
        _LINE_KEY,
        "left_semi",
    )


def deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """For each way to delete up to ``max_edits`` of a line's ``units``: the hash of the rest, and the ``gaps`` left.

    A gap is numbered by the units before it, and by how many earlier gaps lie at the same spot. The
    hash is the exclusive or over each unit's hash at its position. A deletion moves all later units
    by one, and the change that this makes is computed for all positions at once, so a variant costs
    the same however long its line is.
    """

    def change_from(deletion: int) -> str:
        moved = f"xxhash64(i, get(units, i + {deletion})) ^ xxhash64(i, get(units, i + {deletion + 1}))"
        reaches = "transform(sequence(0, length(bin(size(units))) - 1), power -> shiftleft(1, power))"
        doubled = (
            "transform(sums, (total, i) -> total ^ coalesce(get(sums, i + reach), 0))"
        )
        return f"aggregate({reaches}, transform(units, (unit, i) -> {moved}), (sums, reach) -> {doubled})"

    # Hashing skips a null, so beyond a line's end these terms would be 0.
    terms = "transform(units, (unit, i) -> xxhash64(i, unit) ^ xxhash64(i))"
    variants = lines.selectExpr(
        *_LINE_KEY,
        f"aggregate({terms}, 0L, (total, term) -> total ^ term) AS key",
        f"array({', '.join(map(change_from, range(max_edits)))}) AS changes",
        "size(units) AS length",
        "CAST(array() AS ARRAY<INT>) AS gaps",
        "0 AS at",
        "0 AS run",
    )
    for deletion in range(max_edits):
        # Deletions go from left to right. One just past the end deletes nothing.
        gap = f"next * {max_edits} + if(next = at, run, 0)"
        variants = variants.selectExpr(
            "*", "explode(sequence(at, length)) AS next"
        ).selectExpr(
            *_LINE_KEY,
            f"if(next < length, key ^ changes[{deletion}][next], key) AS key",
            "changes",
            "length - int(next < length) AS length",
            f"if(next < length, array_append(gaps, {gap}), gaps) AS gaps",
            "next AS at",
            "if(next = at, run, 0) + 1 AS run",
        )
    return variants.select(*_LINE_KEY, "key", "gaps")


def find_variant_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """For every ``later`` line that is within the bound of an earlier one, at least one such ``earlier`` line.

    Through a shared variant, two lines are one edit apart for each gap in either: a gap in both is a
    replacement. So a variant is keyed once for each subset of its gaps that a partner may have too,
    and per key the earliest line with at most 0, 1, ... further gaps stands for all others. A key thus
    holds ``max_edits + 1`` lines and gives one pair per row, however many lines or gaps crowd it.
    """
    shared = materialize(
        _filter_duplicate_keys(materialize(deletion_variants(lines, max_edits)))
    )
    # Hashing skips a null, so a subset has the same key wherever its gaps stand among the others.
    picked = ", ".join(
        f"if(bit_get(subset, {at}) = 1, get(gaps, {at}), NULL)"
        for at in range(max(max_edits, 1))
    )
    keyed = shared.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(gaps)) - 1)) AS subset"
    ).selectExpr(
        f"{_LINE_KEY_STRUCT} AS later",
        f"xxhash64(key, {picked}) AS key",
        "size(gaps) - bit_count(subset) AS further",
        f"{max_edits} - size(gaps) AS spare",
    )
    earliest = ", ".join(
        f"min(later) FILTER (WHERE further <= {gaps})" for gaps in range(max_edits + 1)
    )
    leaders = aggregate(
        keyed, ["key"], leaders=f"array({earliest})", holders="count(*)"
    )
    return (
        Lookup(materialize(leaders.filter("holders > 1").drop("holders")), ["key"])
        .attach(keyed, "later", how="inner")
        .selectExpr("later", "leaders[spare] AS earlier")
        .filter("earlier < later")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """The places of the later lines whose units really are within the bound of their partner's."""
    units = Lookup(lines.selectExpr(f"{_LINE_KEY_STRUCT} AS place", "units"), ["place"])
    pairs = units.attach(
        materialize(pairs), "later", on=["earlier"], prefix="earlier_", how="inner"
    )
    pairs = pairs.join(units.table.withColumnRenamed("place", "later"), "later")
    return pairs.filter(
        within_edit_distance("units", "earlier_units", max_edits)
    ).select("later.*")


def within_edit_distance(left: str, right: str, bound: int) -> str:
    """SQL for whether two non-empty arrays are at most ``bound`` edits apart.

    It folds Levenshtein's table row by row, keeping only the cells within ``bound`` of the diagonal.
    """
    band, far = range(2 * bound + 1), bound + 1

    def from_above(cell: int) -> str:
        replaced = (
            f"above[{cell}] + if({left}[i] <=> get({right}, i + {cell - bound}), 0, 1)"
        )
        return (
            f"least({replaced}, above[{cell + 1}] + 1)"
            if cell + 1 in band
            else replaced
        )

    cells = (
        f"least({far}, {', '.join(f'{from_above(at)} + {cell - at}' for at in range(cell + 1))})"
        for cell in band
    )
    top = ", ".join(str(cell - bound if cell >= bound else far) for cell in band)
    bottom = f"aggregate(sequence(0, size({left}) - 1), array({top}), (above, i) -> array({', '.join(cells)}))"
    return f"coalesce(get({bottom}, size({right}) - size({left}) + {bound}) <= {bound}, false)"
