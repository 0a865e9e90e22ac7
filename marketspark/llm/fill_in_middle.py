"""Fill-in-middle training texts: a document's middle moves behind its suffix.

One match of ``(unit)*`` over the whole text keeps the end of every repetition, so the
list of ends gives the number of units and both cut offsets at once. A unit is a code
point unless another pattern is given, for example ``\\S*\\s*`` for words; units must cover
the text from its start to its end, otherwise the document stays plain.

Which texts change, how they are arranged and where they are cut follow from a hash of
the document id alone, so a rerun or a repeated row gives the same result.

Defined results: a null text counts as empty; an empty text, and one that contains a
marker, stays plain; a null id is hashed like an empty one. Other columns pass through.
The match holds about 250 bytes per unit of the text at hand while it runs.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
CODE_POINT = r"(?s:.)"

RESULT = "struct<form:string, n_units:bigint, prefix_chars:bigint, middle_chars:bigint, output:string>"
_ARROW = pa.struct([("form", pa.string()), ("n_units", pa.int64()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def fill_in_middle(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", to: str = "fim", seed: int = 1, unit: str = CODE_POINT,
                   changed_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with column ``to``: the form (``plain``, ``psm`` or ``spm``), the cuts and the arranged text."""

    @F.arrow_udf(RESULT)
    def arrange(ids: pa.Array, texts: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit})*")
        rows = [_arranged(units, f"{seed}:{i.as_py() or ''}", t.as_py() or "", changed_percent, suffix_first_percent)
                for i, t in zip(ids, texts)]
        return pa.array(rows, _ARROW)

    return docs.withColumn(to, arrange(F.col(doc_id).cast("string"), F.col(text)))


def _arranged(units: regex.Pattern, key: str, text: str, changed_percent: int, suffix_first_percent: int) -> tuple:
    found = units.fullmatch(text)
    ends = found.ends(1) if found and text else []
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, change, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(ends)
    if not n or change % 100 >= changed_percent or any(x in text for x in MARKERS):
        return "plain", n, None, None, text
    first, second = (ends[k - 1] if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = MARKERS
    if order % 100 < suffix_first_percent:
        return "spm", n, first, second - first, f"{s}{suffix}{p}{prefix}{m}{middle}"
    return "psm", n, first, second - first, f"{p}{prefix}{s}{suffix}{m}{middle}"


def restored(fim: str = "fim") -> Column:
    """The original text, from the arranged text and its form."""
    form, output = F.col(f"{fim}.form"), F.col(f"{fim}.output")
    parts = F.split(output, "|".join(f"\\Q{x}\\E" for x in MARKERS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
