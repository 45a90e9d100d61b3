"""Formatting conversations as training text.

Templates are written in a small language::

    {{ turn.text | escape }}                    a value, filtered
    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == 'user' and not loop.last %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}    text that a model is trained to write

A template is parsed into a syntax tree, constant parts are folded, and what is left becomes
nested Python closures, compiled once in each task. The language has no calls, no attributes
other than dictionary keys and no way to reach Python objects, so a template from elsewhere
can't do harm.

``escape`` keeps control strings in a text apart from the template's own. A zero-width joiner
goes after the first character of each control string; where a text already has such joiners,
it gets one more, so ``unescape`` gives the text back to the letter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}<s>[INST]{{ turn.role | escape }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)
JOINER = "\u2060"

_ESCAPABLE = re.compile("|".join(f"{re.escape(c[0])}{JOINER}*(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}{JOINER}+(?={re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*(?:\.\w+)*)|(==|!=|[|()+]))")


def escape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0] + JOINER, text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    pass


class _Expression:
    """Recursive-descent parser of one expression; nodes are tuples led by their kind."""

    def __init__(self, source: str) -> None:
        self.tokens: list[str] = []
        at = 0
        while source[at:].strip():
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in a template: {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()

    def parse(self) -> tuple:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r} in a template")
        return node

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = (sign, node, self.joined())
        return node

    def joined(self) -> tuple:
        node = self.filtered()
        while self.take("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while self.take("|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r} in a template")
            node = ("filter", name, node)
        return node

    def value(self) -> tuple:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed in a template")
            return node
        token = self.tokens.pop(0) if self.tokens else ""
        if token[:1] in ("'", '"'):
            return ("constant", token[1:-1])
        if not re.match(r"[A-Za-z_]", token):
            raise TemplateError(f"a value is missing in a template before {token!r}")
        return ("name", token.split("."))


def parse(template: str) -> list[tuple]:
    """The syntax tree of a template: a list of nodes."""
    stack: list[tuple[str, list[tuple]]] = [("", [])]
    opened: list[tuple] = []
    for part in _TAGS.split(template):
        body = stack[-1][1]
        if part.startswith("{{"):
            body.append(("text", _Expression(part[2:-2]).parse()))
        elif not part.startswith("{%"):
            body.append(("text", ("constant", part)))
        else:
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "for" and (loop := re.fullmatch(r"(\w+) in (.+)", rest.strip(), re.DOTALL)):
                opened.append((loop[1], _Expression(loop[2]).parse()))
                stack.append(("for", []))
            elif word == "if":
                opened.append((_Expression(rest).parse(),))
                stack.append(("if", []))
            elif word == "generation":
                opened.append(())
                stack.append(("generation", []))
            elif word == "else" and stack[-1][0] == "if":
                opened[-1] += (body,)
                stack[-1] = ("if", [])
            elif word.startswith("end") and word[3:] == stack[-1][0] != "":
                kind, body = stack.pop()
                stack[-1][1].append((kind, *opened.pop(), body))
            else:
                raise TemplateError(f"unexpected {part!r} in a template")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]!r} is not closed in a template")
    return stack[0][1]


def fold(node: tuple) -> tuple:
    """Evaluate an expression as far as it is constant."""
    kind, *parts = node
    if kind in ("constant", "name"):
        return node
    parts = [fold(p) if isinstance(p, tuple) else p for p in parts]
    if all(p[0] == "constant" for p in parts if isinstance(p, tuple)):
        return ("constant", _evaluator((kind, *parts))({}))
    return (kind, *parts)


def fold_body(nodes: list[tuple]) -> list[tuple]:
    """Fold the expressions, choose among constant conditions and join neighbouring texts."""
    folded: list[tuple] = []
    for kind, *parts in nodes:
        if kind == "text":
            new = [("text", fold(parts[0]))]
        elif kind == "if":
            condition, *bodies = fold(parts[0]), *[fold_body(b) for b in parts[1:]]
            bodies = [*bodies, []][:2]
            new = [("if", condition, *bodies)] if condition[0] != "constant" else bodies[0 if condition[1] else 1]
        elif kind == "for":
            new = [("for", parts[0], fold(parts[1]), fold_body(parts[2]))]
        else:
            new = [(kind, fold_body(parts[0]))]
        for node in new:
            last = folded[-1] if folded else None
            if node[0] == "text" == (last or node[:0] or ("",))[0] and node[1][0] == last[1][0] == "constant":
                folded[-1] = ("text", ("constant", _string(last[1][1]) + _string(node[1][1])))
            elif node != ("text", ("constant", "")):
                folded.append(node)
    return folded


def _string(value: object) -> str:
    return "" if value is None else str(value)


def _evaluator(node: tuple) -> Callable[[dict], object]:
    kind, *parts = node
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        first, *keys = parts[0]

        def look_up(scope: dict) -> object:
            value = scope.get(first)
            for key in keys:
                value = value.get(key) if isinstance(value, dict) else None
            return value

        return look_up
    if kind == "filter":
        apply, value = FILTERS[parts[0]], _evaluator(parts[1])
        return lambda scope: apply(_string(value(scope)))
    if kind == "not":
        value = _evaluator(parts[0])
        return lambda scope: not value(scope)
    a, b = map(_evaluator, parts)
    return {
        "and": lambda scope: a(scope) and b(scope),
        "or": lambda scope: a(scope) or b(scope),
        "==": lambda scope: a(scope) == b(scope),
        "!=": lambda scope: a(scope) != b(scope),
        "+": lambda scope: _string(a(scope)) + _string(b(scope)),
    }[kind]


class Output:
    """The text written so far, and the ranges a model is trained on."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.trained: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: tuple) -> Callable[[dict, Output], None]:
    kind, *parts = node
    if kind == "text":
        value = _evaluator(parts[0])
        return lambda scope, out: out.write(_string(value(scope)))
    if kind == "if":
        condition, then, other = _evaluator(parts[0]), _writer(parts[1]), _writer(parts[2])
        return lambda scope, out: (then if condition(scope) else other)(scope, out)
    if kind == "for":
        name, items, body = parts[0], _evaluator(parts[1]), _writer(parts[2])

        def loop(scope: dict, out: Output) -> None:
            values = items(scope)
            values = values if isinstance(values, list) else []
            for i, value in enumerate(values):
                body({**scope, name: value, "loop": {"first": i == 0, "last": i == len(values) - 1}}, out)

        return loop
    body = _writer(parts[0])

    def generation(scope: dict, out: Output) -> None:
        start = out.length
        body(scope, out)
        out.trained.append((start, out.length))

    return generation


def compile_template(template: str) -> Callable[[list[dict]], Output]:
    """A function that renders the turns of a conversation."""
    write = _writer(fold_body(parse(template)))

    def render(turns: list[dict]) -> Output:
        out = Output()
        write({"turns": turns}, out)
        return out

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn that ``TEMPLATE`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted, trained.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, a NULL first, and within one turn by role and text; repeated rows are repeated turns.
    NULL roles and texts are empty. ``trained`` holds the ranges of characters, start and end,
    under the loss mask. A conversation is formatted as a whole, so it has to fit into a task.
    """
    compile_template(template)  # so that errors show at once
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            found = [render(x.as_py()) for x in batch["turns"]]
            ranges = [[{"start": a, "end": b} for a, b in out.trained] for out in found]
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(["".join(out.parts) for out in found], pa.string()), pa.array(ranges, pa.list_(span))],
                names=["conv_id", "formatted", "trained"],
            )

    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, trained array<struct<start: long, end: long>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and SHA-256 digests.

    Per conversation: n_turns, turns_sha256 (role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (the text under the loss mask) and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, turns, trained = [], [], []
            for text, ranges in zip(batch["formatted"].to_pylist(), batch["trained"].to_pylist()):
                read = read_turns(text)
                counts.append(len(read))
                turns.append("".join(f"{role}\n{said}\n" for role, said in read))
                trained.append("".join(unescape(text[r["start"]:r["end"]]) for r in ranges))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(counts, pa.int64()), pa.array(turns, pa.string()), pa.array(trained, pa.string()), batch["n"]],
                names=["conv_id", "n_turns", "turns", "loss", "formatted_chars"],
            )

    rows = formatted.select("conv_id", "formatted", "trained", F.length("formatted").cast("long").alias("n"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    read = rows.mapInArrow(run, f"conv_id {kind}, n_turns long, turns string, loss string, formatted_chars long")
    return read.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
