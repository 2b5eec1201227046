"""A literal, character-by-character parser of one CSV file's lines, for checking the Spark job."""

from __future__ import annotations

N_FIELDS = 21


def parse_records(lines: list[tuple[int, str]]):
    """Yield (line_no, problem, fields, values) for each record of one file's (line_no, text) lines."""
    lines = sorted(lines)
    if not lines:
        return
    texts = [t for _, t in lines]
    nos = [n for n, _ in lines]
    if texts[0].startswith("﻿"):
        texts[0] = texts[0][1:]
    for i in range(len(texts)):
        if texts[i].endswith("\r"):
            texts[i] = texts[i][:-1]
    i = 1  # line 1 is the header
    while i < len(texts):
        if texts[i] == "":
            i += 1
            continue
        start_no = nos[i]
        fields: list[str | None] = []
        buf: list[str] = []
        quoted = False       # inside a quoted field
        was_quoted = False   # current field was quoted
        after_close = False  # just closed a quoted field
        problem = None
        line = texts[i]
        pos = 0
        while True:
            if pos >= len(line):
                if quoted:
                    if i + 1 < len(texts):
                        buf.append("\n")
                        i += 1
                        line, pos = texts[i], 0
                        continue
                    problem = problem or "open_quote"
                    break
                fields.append("".join(buf) if (buf or was_quoted) else None)
                break
            ch = line[pos]
            if quoted:
                if ch == '"':
                    if pos + 1 < len(line) and line[pos + 1] == '"':
                        buf.append('"')
                        pos += 2
                        continue
                    quoted, after_close = False, True
                else:
                    buf.append(ch)
                pos += 1
                continue
            if after_close and ch != ",":
                # read on as plain text: later fields may still be quoted and hold line breaks
                problem, after_close = "bad_quote", False
            if ch == ",":
                fields.append("".join(buf) if (buf or was_quoted) else None)
                buf, was_quoted, after_close = [], False, False
            elif ch == '"' and not buf and not was_quoted:
                quoted = was_quoted = True
            else:
                buf.append(ch)
            pos += 1
        i += 1
        if problem:
            yield start_no, problem, None, None
        elif len(fields) != N_FIELDS:
            yield start_no, "field_count", len(fields), None
        else:
            yield start_no, None, None, fields
