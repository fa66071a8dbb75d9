"""A language-agnostic lexer that extracts assignments from source code and configuration files.

It recognizes ``name = value`` and its variants in Python, JavaScript, Java, Go, C, PHP, R, Ruby
and shells, including chained and parallel assignments; setter calls; keys in JSON, YAML, TOML and
INI files; XML elements, Dockerfiles, command-line flags, connection strings and URLs. All of these
are also recognized when embedded in prose. Runtime is linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

QUOTED = "quoted"
BARE = "bare"
VARIABLE = "variable"
CALL = "call"


class Term(NamedTuple):
    """A span within an assigned value. A bare word is a literal unless it names a constant.

    The span of a call or subscript ends at its opening bracket, and its value is unknown.
    """

    kind: str
    start: int
    end: int


class Assignment(NamedTuple):
    name: str
    terms: list[Term]


_NAME_CHARACTERS = f"{string.ascii_letters}{string.digits}_"
_TARGET = re.compile(
    r"""
      (?<![\w.:-])(?:key|name)["']?[=:][ ]?["']?(?P<attribute>[\w.:-]++)["']?
      [,\s]++["']?value["']?[=:][ ]?
    | <(?P<element>[\w.:-]++)>(?=[^<>\n]++</)
    | (?:\#define|\bENV)[ \t]++(?P<macro>\w++)[ \t]++(?!=)
    | \b(?:config|define|option|put|[sS]et(?:default|env|Header|Property)?)
      \(\s*+["'](?P<entry>[\w.-]++)["'],\s*+
    | \b(?:set|with)(?P<setter>[A-Z_]\w*+)\((?![\w.]++[ ]?[=:])
    | (?<![\w.-])--(?P<flag>\w[\w.-]*+)[ ](?![-=:])
    | (?m:^)[ \t]*+(?P<names>[\w.]++(?:,[ ]?[\w.]++)++)[ ]:?=[ ]
    | ://[^\s/:@]*+:(?P<userinfo>[^\s/@]++)(?=@)
    | (?<![\w.-])(?P<name>[\w.-]++)(?:\[\d*+\]|["']?\]?)
      (?: [ \t]*+:[ \t]*+[A-Za-z_&][\w.\[\]]*+(?:[ ]\|[ ]\w++)*+[ ](?==)         # a declared type
        | [ ]string[ ](?==) )?
      [ \t]*+(?P<operator> :=|=>|[+.]=|=(?!=)|:(?!:|//)|<-(?=[ ]) )[ \t]*+
      (?: \\?\r?\n[ \t]++(?=["'][^"'\n]*+["'](?![ ]?[:=])) )?          # a string on the next line
    """,
    re.VERBOSE,
)
_OPERAND = r"""
    (?: [\w.]*(?:get|getenv|getProperty|fetch)\(\s*+["'][\w.-]++["'],\s*+      # a lookup's default
      | (?P<parenthesis>\(\s*+)
      | (?:Basic|Bearer)[ ] )?
    (?: [rbuf]{0,2}(?P<quote>\"\"\"|'''|["'`])
        (?P<quoted>(?:(?<=\"\"\"|''')(?s:.*?)|(?:\\.|[^\\\n])*?))(?P=quote)
      | [|>][+-]?(?P<block>(?:\r?\n[ ]++(?:-----[A-Z ]++-----|[^\s:]++)(?=\r?\n|$))++)
      | \$\{(?P<variable>[\w.-]++)\}
      | (?P<bare>[^\s"'`,;<>(){}\[\]%s]++)(?P<call>[(\[])? )
"""
_TERM, _EMBEDDED_TERM = (
    re.compile(_OPERAND % delimiters, re.VERBOSE) for delimiters in ("", "&")
)
_CONNECTOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\?\?|(?<=[ ])(?:or|\.)(?=[ ]))\s*+ | [ ](?=["'])""",
    re.VERBOSE,
)
_NEXT_STRING = re.compile(r"""\s*+\+?\s*+(?=[rbuf]{0,2}["'])""")
_NEXT_VALUE = re.compile(r",[ ]?")
# An alias for the same value: another target in a chained assignment, or a YAML anchor.
_ALIAS = re.compile(r"([\w.]++)[ ]=[ ]|&([\w-]++)[ ]")
# Non-literal parts of a string: placeholders, PEM delimiters, line breaks and HTTP auth schemes.
_NOT_LITERAL = re.compile(
    r"""[$#]?\{([\w.-]++)\}|-----[A-Z ]++-----|\r?\n\s*+|(?<=["'`])(?:Basic|Bearer)[ ]"""
)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in order, including those nested in values such as URL query strings."""
    for assignment in _scan_assignments(text, 0, len(text), _TERM):
        yield assignment
        for term in assignment.terms:
            yield from _scan_assignments(text, term.start, term.end, _EMBEDDED_TERM)


def _scan_assignments(
    text: str, pos: int, end: int, term_pattern: re.Pattern
) -> Iterator[Assignment]:
    while target := _TARGET.search(text, pos, end):
        name = target["name"] or target[target.lastgroup]
        pos = target.end()
        if target["userinfo"]:
            yield Assignment(
                "password", _parse_interpolated_string(text, *target.span("userinfo"))
            )
        elif target["element"]:
            start, pos = pos, text.index("<", pos)
            yield Assignment(name, _parse_interpolated_string(text, start, pos))
        elif target["names"]:
            assignments, pos = _parse_parallel_assignment(
                _NEXT_VALUE.split(name), text, pos, end, term_pattern
            )
            yield from assignments
        else:
            assignments, pos = _parse_chained_assignment(
                name, text, pos, end, term_pattern
            )
            if target["operator"] in ("+=", ".="):
                assignments[-1].terms.insert(0, Term(VARIABLE, *target.span("name")))
            yield from assignments


def _parse_parallel_assignment(
    names: list[str], text: str, pos: int, end: int, term_pattern: re.Pattern
) -> tuple[list[Assignment], int]:
    """Parse ``a, b = 1, 2``. With too few values, bind the last names, as in a declaration list."""
    terms, pos = _parse_expression(text, pos, end, term_pattern)
    values = [terms]
    while len(values) < len(names) and (comma := _NEXT_VALUE.match(text, pos, end)):
        terms, pos = _parse_expression(text, comma.end(), end, term_pattern)
        values.append(terms)
    return list(map(Assignment, names[-len(values) :], values)), pos


def _parse_chained_assignment(
    name: str, text: str, pos: int, end: int, term_pattern: re.Pattern
) -> tuple[list[Assignment], int]:
    """Parse ``a = b = 1`` as ``b = 1`` followed by ``a = b``."""
    alias_assignments = []
    while alias := _ALIAS.match(text, pos, end):
        alias_assignments.append(
            Assignment(name, [Term(VARIABLE, *alias.span(alias.lastindex))])
        )
        name, pos = alias[alias.lastindex], alias.end()
    terms, pos = _parse_expression(text, pos, end, term_pattern)
    return [Assignment(name, terms), *reversed(alias_assignments)], pos


def _parse_expression(
    text: str, pos: int, end: int, term_pattern: re.Pattern
) -> tuple[list[Term], int]:
    """Parse a concatenation or fallback chain, returning its operands and end position."""
    terms, in_parens = [], False
    while operand := term_pattern.match(text, pos, end):
        if operand[CALL]:
            # Resume scanning at the unqualified function name, since it may be a setter.
            start = operand.start(BARE)
            qualifier = operand[BARE].rstrip(_NAME_CHARACTERS)
            return [*terms, Term(CALL, start, operand.end())], start + len(qualifier)
        if operand["quote"] or operand["block"]:
            terms += _parse_interpolated_string(text, *operand.span(operand.lastgroup))
        else:
            terms.append(Term(operand.lastgroup, *operand.span(operand.lastgroup)))
        pos = operand.end()
        in_parens = in_parens or bool(operand["parenthesis"])
        next_string = in_parens and _NEXT_STRING.match(text, pos, end)
        if not (connector := next_string or _CONNECTOR.match(text, pos, end)):
            break
        pos = connector.end()
    return terms, pos


def _parse_interpolated_string(text: str, start: int, end: int) -> list[Term]:
    """Split a string into literal spans and interpolated variables."""
    terms = []
    for match in _NOT_LITERAL.finditer(text, start, end):
        terms += [Term(QUOTED, start, match.start()), Term(VARIABLE, *match.span(1))]
        start = match.end()
    return [
        term for term in [*terms, Term(QUOTED, start, end)] if term.start < term.end
    ]
