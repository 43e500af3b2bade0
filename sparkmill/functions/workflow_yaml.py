"""Parse one CI workflow document into the few fields the audit rules read.

This is the only per-row Python in the audit: it turns YAML text into typed
rows (jobs and steps with their positions) and nothing more. Every rule runs
later as a native Spark expression over these rows.
"""

from __future__ import annotations

import hashlib

import yaml

try:
    _Loader = yaml.CSafeLoader
except AttributeError:
    _Loader = yaml.SafeLoader

STEP_TEXT_FIELDS = ("name", "uses", "run")

STEP_TYPE = ("struct<pos:int, is_mapping:boolean, name:string, uses:string, run:string, "
             "step_text:string>")
JOB_TYPE = (f"struct<pos:int, name:string, label:string, is_mapping:boolean, runs_on:string, needs:array<string>, "
            f"strategy_text:string, steps:array<{STEP_TYPE}>, fingerprint:string>")
PARSED_SCHEMA = (f"repository string, filename string, status string, job_count int, detail string, "
                 f"jobs array<{JOB_TYPE}>")


# Deeper documents can exhaust the stack of the YAML constructor.
MAX_DEPTH = 200

# A value that must be shown as text may not unfold to more parts than this.
MAX_PARTS = 10_000

# Merge keys (<<) copy the entries of other mappings, and copies may be copied again:
# a document may not grow by more entries than this.
MAX_MERGED = 100_000
MERGE_TAG = "tag:yaml.org,2002:merge"

# Parsed files are held until they come from so much text or so many files.
PART_CHARS = 500_000
PART_FILES = 500


class UnreadableDocument(ValueError):
    """The document is valid YAML but can't be held or shown."""


def _check_depth(text: str) -> None:
    """Refuse documents nested deeper than ``MAX_DEPTH``, without building them."""
    # Every level takes a bracket or a further column, so most documents need no closer look.
    if text.count("[") + text.count("{") + max(map(len, text.splitlines()), default=0) < MAX_DEPTH:
        return
    depth = 0
    for event in yaml.parse(text, Loader=_Loader):
        if isinstance(event, yaml.CollectionStartEvent):
            depth += 1
            if depth > MAX_DEPTH:
                raise UnreadableDocument(f"nested deeper than {MAX_DEPTH} levels")
        elif isinstance(event, yaml.CollectionEndEvent):
            depth -= 1


def _check_merges(root: yaml.Node) -> None:
    """Refuse documents whose merge keys copy too many entries, judged on the nodes before anything is copied."""
    sizes: dict[int, int] = {}

    def entries(node: yaml.Node) -> int:
        """How many entries a mapping has, those it merges included."""
        if isinstance(node, yaml.SequenceNode):
            return sum(map(entries, node.value))
        if not isinstance(node, yaml.MappingNode):
            return 0
        if id(node) not in sizes:
            sizes[id(node)] = 0  # for a mapping that merges itself
            sizes[id(node)] = sum(entries(value) if key.tag == MERGE_TAG else 1 for key, value in node.value)
        return sizes[id(node)]

    todo, seen, total = [root], set(), 0
    while todo:
        node = todo.pop()
        if id(node) in seen or isinstance(node, yaml.ScalarNode):
            continue
        seen.add(id(node))
        if isinstance(node, yaml.MappingNode):
            if any(key.tag == MERGE_TAG for key, _ in node.value):
                total += entries(node)
                if total > MAX_MERGED:
                    raise UnreadableDocument(f"merge keys copy more than {MAX_MERGED} entries")
            todo += [part for pair in node.value for part in pair]
        else:
            todo += node.value


def _read(text: str):
    """Build the document, once it is known to stay within bounds."""
    _check_depth(text)
    loader = _Loader(text)
    try:
        root = loader.get_single_node()
        if root is None:
            return None
        _check_merges(root)
        return loader.construct_document(root)
    finally:
        loader.dispose()


def fingerprint(value) -> str:
    """A hash of nested data that ignores the order of keys but not that of list items.

    Numbers, texts, truth values and times of different kinds differ, as ``1``
    and ``"1"`` do. A part that aliases share is hashed once.
    """
    known: dict[int, str] = {}

    def of(part) -> str:
        if not isinstance(part, (dict, list, tuple, set)):
            return f"{type(part).__name__}:{part!r}"
        if id(part) not in known:
            known[id(part)] = "itself"  # for data that holds itself
            if isinstance(part, dict):
                inner = sorted(f"{of(k)}={of(v)}" for k, v in part.items())
            else:
                inner = sorted(map(of, part)) if isinstance(part, set) else list(map(of, part))
            shown = f"{'map' if isinstance(part, dict) else 'list'}{len(inner)}" + "".join(f"|{len(x)}:{x}" for x in inner)
            known[id(part)] = hashlib.sha256(shown.encode("utf-8", "surrogatepass")).hexdigest()
        return known[id(part)]

    return hashlib.sha256(of(value).encode("utf-8", "surrogatepass")).hexdigest()


def _words_within(value) -> str:
    """All keys and plain values within ``value``, a line each; parts shared by aliases appear once."""
    todo, seen, found = [value], set(), []
    while todo:
        part = todo.pop()
        if not isinstance(part, (dict, list, tuple, set)):
            found.append(str(part))
        elif id(part) not in seen:
            seen.add(id(part))
            todo += [*part, *part.values()] if isinstance(part, dict) else part
    return "\n".join(found)


def _shown(value) -> str:
    """``str(value)``, refused if aliases would unfold it beyond ``MAX_PARTS``."""
    todo, parts = [value], 0
    while todo:
        part = todo.pop()
        parts += 1
        if parts > MAX_PARTS:
            raise UnreadableDocument(f"a value unfolds to more than {MAX_PARTS} parts")
        if isinstance(part, (dict, list, tuple, set)):
            todo += [*part, *part.values()] if isinstance(part, dict) else part
    return str(value)


def _needs(value) -> list[str]:
    if value is None or value == "" or value == [] or value == {}:
        return []
    if isinstance(value, (list, tuple)):
        return [_shown(v) for v in value]
    return [_shown(value)]


def _step(pos: int, step) -> dict:
    if not isinstance(step, dict):
        return {"pos": pos, "is_mapping": False, "name": None, "uses": None, "run": None,
                "step_text": None}
    text = {k: step[k] if isinstance(step.get(k), str) else None for k in STEP_TEXT_FIELDS}
    return {"pos": pos, "is_mapping": True, **text, "step_text": _words_within(step)}


def _job(pos: int, name, job) -> dict:
    if not isinstance(job, dict):
        return {"pos": pos, "name": str(name), "is_mapping": False, "runs_on": None, "needs": [],
                "strategy_text": None, "steps": [], "label": str(name), "fingerprint": None}
    steps = job.get("steps", [])
    steps = steps if isinstance(steps, list) else []
    runs_on = job["runs-on"] if "runs-on" in job else "unknown"
    shown = job.get("name")
    return {"pos": pos, "name": str(name), "is_mapping": True,
            "label": shown if isinstance(shown, str) and shown else str(name),
            "runs_on": runs_on if isinstance(runs_on, str) else _shown(runs_on),
            "needs": _needs(job.get("needs")),
            "strategy_text": _words_within(job.get("strategy", {})),
            "steps": [_step(i, s) for i, s in enumerate(steps)],
            "fingerprint": fingerprint(job)}


def _shape_problem(jobs: dict) -> str | None:
    for job_name, job in jobs.items():
        if not isinstance(job, dict):
            continue
        steps = job.get("steps", [])
        if not isinstance(steps, list):
            continue
        for i, step in enumerate(steps):
            if not isinstance(step, dict):
                continue
            for key in STEP_TEXT_FIELDS:
                if key in step and not isinstance(step[key], str):
                    return (f"job '{job_name}' step {i}: '{key}' is "
                            f"{type(step[key]).__name__}, not text")
    return None


def parse_workflow(text: str | None) -> dict:
    """Classify one document and extract its jobs.

    status is 'parse_error' (not valid YAML), 'no_jobs' (not a mapping with a
    'jobs' key), 'bad_shape' ('jobs' not a mapping, or a step's name, uses or
    run present but not text) or 'ok'. Jobs are returned for 'ok' files only.
    """
    text = text or ""
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        doc = _read(text)
    except Exception as exc:  # any failure to read the document is a parse error
        return {"status": "parse_error", "job_count": None,
                "detail": f"{type(exc).__name__}: {exc}", "jobs": []}
    if not isinstance(doc, dict) or "jobs" not in doc:
        return {"status": "no_jobs", "job_count": None, "detail": "No jobs found", "jobs": []}
    jobs = doc["jobs"]
    if not isinstance(jobs, dict):
        return {"status": "bad_shape", "job_count": None,
                "detail": f"'jobs' is {type(jobs).__name__}, not a mapping", "jobs": []}
    problem = _shape_problem(jobs)
    if problem:
        return {"status": "bad_shape", "job_count": None, "detail": problem, "jobs": []}
    try:
        found = [_job(i, name, job) for i, (name, job) in enumerate(jobs.items())]
    except UnreadableDocument as exc:
        return {"status": "bad_shape", "job_count": None, "detail": str(exc), "jobs": []}
    return {"status": "ok", "job_count": len(jobs), "detail": None, "jobs": found}


def _arrow_schema():
    import pyarrow as pa
    step = pa.struct([("pos", pa.int32()), ("is_mapping", pa.bool_()), ("name", pa.string()),
                      ("uses", pa.string()), ("run", pa.string()), ("step_text", pa.string())])
    job = pa.struct([("pos", pa.int32()), ("name", pa.string()), ("label", pa.string()),
                     ("is_mapping", pa.bool_()), ("runs_on", pa.string()), ("needs", pa.list_(pa.string())),
                     ("strategy_text", pa.string()), ("steps", pa.list_(step)), ("fingerprint", pa.string())])
    return pa.schema([("repository", pa.string()), ("filename", pa.string()),
                      ("status", pa.string()), ("job_count", pa.int32()), ("detail", pa.string()),
                      ("jobs", pa.list_(job))])


def parse_batches(batches):
    """``mapInArrow`` body: (repository, filename, content) batches to parsed rows.

    Parsed files take many times their text in memory, so they are handed on
    whenever they come from ``PART_CHARS`` characters or ``PART_FILES`` files.
    """
    import pyarrow as pa
    schema = _arrow_schema()
    for batch in batches:
        columns = [batch.column(name) for name in ("repository", "filename", "content")]
        out, chars = {name: [] for name in schema.names}, 0
        for i in range(batch.num_rows):
            repo, fname, content = (column[i].as_py() for column in columns)
            parsed = parse_workflow(content)
            out["repository"].append(repo)
            out["filename"].append(fname)
            for key in ("status", "job_count", "detail", "jobs"):
                out[key].append(parsed[key])
            chars += len(content or "")
            if chars >= PART_CHARS or len(out["jobs"]) == PART_FILES:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out, chars = {name: [] for name in schema.names}, 0
        if out["jobs"]:
            yield pa.RecordBatch.from_pydict(out, schema=schema)
