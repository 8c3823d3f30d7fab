"""clinlake: hospital-admission analytics as Spark jobs.

Raw patients and admissions become Bronze, Silver and Gold tables with
lineage, quarantine and quality checks; Gold feeds a 30-day readmission
model, batch and streaming risk scoring, and lexical or dense evidence
search with cited answers. Event topics and landed FHIR responses are
validated and deduplicated as batch or streaming DataFrames.
"""

from functools import lru_cache

__version__ = "0.1.0"


@lru_cache(maxsize=1)
def code_digest() -> str:
    """SHA-256 of this library's source files, for keys of artefacts the code derives.

    Any change to the code yields a new digest, so models and indexes built
    by earlier code are never mistaken for current ones.
    """
    import hashlib
    import pathlib

    root = pathlib.Path(__file__).resolve().parent
    digest = hashlib.sha256()
    if not root.is_dir():
        # Shipped as an archive, which then is the file above this one.
        archive = next(p for p in root.parents if p.is_file())
        digest.update(archive.read_bytes())
    for path in sorted(root.rglob("*.py")):
        digest.update(str(path.relative_to(root)).encode("utf-8"))
        digest.update(path.read_bytes())
    return digest.hexdigest()
