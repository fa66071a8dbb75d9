"""Detect and redact credentials in text, without a shuffle.

Three regexes match secrets with a known format. In addition, the text is parsed into assignments,
constants are propagated, and each literal is scored by the most sensitive variable name that its
value flows into. In ``a = "x9"; b = a + "Kq7pLm"; db_pwd = b`` both literals are detected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from gloomcast.llm.arrays import batched_arrow_udf, utf8
from gloomcast.llm.assignments import BARE, QUOTED, parse_assignments

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "literal")
REDACTED = "[REDACTED]"

# Confidence that a variable holds a secret, by keyword in its name.
SENSITIVE_NAMES = {
    "password|passwd|passphrase|pwd|secret|credential": 1.0,
    "(?:api|access|account|app|auth|encryption|master|private|secret|signing)[_.-]?key": 1.0,
    "token|bearer|authorization": 0.9,
    r"(?:^|[^a-z])(?:pass|auth)": 0.7,
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
NON_SECRET_SUFFIXES = frozenset(
    "count dir endpoint env error field file format header hash hint id label length message name "
    "path pattern policy prompt regex size ttl type uri url var".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)(.)\1*+|<.*>|\[.*\]|\{\{.*|%\w|none|null|true|false|changeme|(?:your|example|dummy)\b.*"
    r"|your_.*"
)
_EXPRESSION = re.compile(r"\$\w+|[A-Za-z_.]+[!?]?")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"\s", "[a-z]", "[A-Z]", "[0-9]", r"[^\sA-Za-z0-9]"))
)
_MIN_LITERAL_LENGTH = 6
# Text that does not match this pattern cannot contain a finding, so it is not parsed.
_PREFILTER_PATTERN = (
    r"(?i:pass|pwd|secret|credential|key|token|bearer|auth)|://|AKIA|[0-9a-f]{24}"
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret_start": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(
    docs: DataFrame, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add a ``secrets`` column of findings in the full text, sorted by start, then ``KINDS`` order.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. An ``assign``
    finding starts at its keyword, and the secret itself at ``secret_start``. A ``literal`` finding
    also has the ``name`` of the variable it flows into and a ``score`` of at least ``threshold``.
    Findings of different kinds may overlap. Null or empty text yields an empty array.
    """
    findings = _prefiltered_udf(
        lambda doc: find_secrets(doc, threshold), _FINDINGS_TYPE
    )(utf8(text))
    return docs.withColumn("secrets", coalesce(findings, array()))


def redact_secrets(
    docs: DataFrame, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Replace every secret with ``REDACTED``, preserving all rows, other text and nulls."""

    def redact(doc: str) -> bytes | None:
        parts, pos = [], 0
        for start, end in sorted(
            (f.secret_start, f.end) for f in find_secrets(doc, threshold)
        ):
            if start >= pos:
                parts += [doc[pos:start], REDACTED]
            pos = max(pos, end)
        return (
            "".join([*parts, doc[pos:]]).encode(errors="surrogateescape")
            if parts
            else None
        )

    redacted = _prefiltered_udf(redact, pa.binary())(utf8(text)).cast("string")
    return docs.withColumn(text, coalesce(redacted, text))


def find_secrets(text: str, threshold: float = 0.5) -> list[Finding]:
    """Return the sorted findings for a single text."""
    findings = [
        Finding(kind, *match.span(), match.start(match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    findings += {
        literal for literal in _score_literals(text) if literal.score >= threshold
    }
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f[2:]))


def _prefiltered_udf(
    func: Callable[[str], object], dtype: pa.DataType
) -> Callable[..., Column]:
    """Build a UDF that applies ``func`` to text matching the prefilter and is null otherwise."""

    def process_batch(texts: pa.Array) -> pa.Array:
        # The batch is a sliced array, which Arrow's ``if_else`` would corrupt when null-masking.
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        results = [
            (
                func(data.as_py().decode(errors="surrogateescape"))
                if is_candidate
                else None
            )
            for data, is_candidate in zip(texts, candidate_mask, strict=True)
        ]
        return pa.array(results, dtype)

    return batched_arrow_udf(lambda: process_batch, from_arrow_type(dtype))


@dataclass
class _Constant:
    """An assigned value, with its literals, its dependencies and their combined statistics."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list[_Constant] = field(default_factory=list)
    length: int = 0
    alphabets: frozenset[int] = frozenset()
    verdict: tuple[float, str] = (0.0, "")

    def absorb(self, length: int, alphabets: frozenset[int]) -> None:
        self.length, self.alphabets = (
            min(self.length + length, 1 << 30),
            self.alphabets | alphabets,
        )


def _score_literals(text: str) -> Iterator[Finding]:
    """Score literals by propagating values forward through assignments, then scores backward."""
    constants = _extract_constants(text)
    for constant in constants:
        for dependency in constant.uses:
            constant.absorb(dependency.length, dependency.alphabets)
    for constant in reversed(constants):
        base_score = _score_value(constant) and _score_name(
            constant.name
        ) * _score_value(constant)
        score, name = constant.verdict = max(
            constant.verdict, (base_score, constant.name)
        )
        for dependency in constant.uses:
            dependency.verdict = max(dependency.verdict, constant.verdict)
        for start, end in constant.literals:
            yield Finding("literal", start, end, start, name, score)


def _extract_constants(text: str) -> list[_Constant]:
    """Parse assignments into constants, with dependencies ordered first."""
    parsed = [(_Constant(name), terms) for name, terms in parse_assignments(text)]
    # Names resolve to their latest value; forward references use the first plain string assigned.
    bindings = {
        constant.name: constant
        for constant, terms in reversed(parsed)
        if terms and all(term.kind == QUOTED for term in terms)
    }
    for constant, terms in parsed:
        for kind, start, end in terms:
            value = text[start:end]
            if kind != QUOTED and (dependency := _resolve_reference(value, bindings)):
                constant.uses.append(dependency)
            elif _is_literal(kind, value):
                constant.literals.append((start, end))
                class_ids = (
                    i
                    for i, regex in enumerate(_CHARACTER_CLASSES)
                    if regex.search(value)
                )
                constant.absorb(len(value), frozenset(class_ids))
        bindings[constant.name] = constant
    return sorted(
        (constant for constant, _ in parsed), key=lambda constant: bool(constant.uses)
    )


def _resolve_reference(
    reference: str, bindings: dict[str, _Constant]
) -> _Constant | None:
    """Resolve a reference like ``KEY``, ``$KEY``, ``*KEY`` or ``settings.KEY`` to its constant."""
    member = (
        reference.rpartition(".")[2] if _EXPRESSION.fullmatch(reference) else reference
    )
    return bindings.get(reference.lstrip("$*")) or bindings.get(member)


def _is_literal(kind: str, value: str) -> bool:
    """Check for a non-placeholder literal. Unquoted plain words count as variables or prose."""
    has_literal_syntax = kind == QUOTED or (
        kind == BARE and not _EXPRESSION.fullmatch(value)
    )
    return has_literal_syntax and not _PLACEHOLDER.fullmatch(value)


def _score_name(name: str) -> float:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if not words or words[-1] in NON_SECRET_SUFFIXES:
        return 0.0
    normalized_name = "_".join(words)
    stems = (
        stem
        for stem in SENSITIVE_NAMES
        if re.search(f"(?:{stem})s?(_|$)", normalized_name)
    )
    return max(map(SENSITIVE_NAMES.get, stems), default=0.0)


def _score_value(constant: _Constant) -> float:
    """Score a value by length and character variety, penalizing whitespace as a sign of prose."""
    if constant.length < _MIN_LITERAL_LENGTH:
        return 0.0
    complexity = len(constant.alphabets - {0}) + (constant.length >= 20)
    return min(1.0, 0.4 + 0.2 * complexity) * (0.45 if 0 in constant.alphabets else 1)
