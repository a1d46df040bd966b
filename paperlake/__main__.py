"""Command line: run a job over a data folder and write its result.

    python -m paperlake list
    python -m paperlake run featurize_corpus --data-dir /landing --out /results/features_rows
    python -m paperlake featurize /texts --out /results/features
    python -m paperlake run archives_to_features --data-dir /landing --out /results/rows --master local[8]

``--out`` receives the job's result rows as Parquet (never overwritten).
``featurize`` reads the ``folder/*.txt`` files of a live folder and writes their
feature table there.  Jobs that also write their own tables (feature tables, unpacked members,
texts) put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from paperlake.plans import audit, events, ingest, listing, similarity, streams, text_corpus
from paperlake.session import build_session

JOBS = {
    "featurize_corpus": text_corpus.featurize_corpus,
    "featurize_sample": text_corpus.featurize_sample,
    "featurize_documents": text_corpus.featurize_documents,
    "featurize_corpus_vocabulary": text_corpus.featurize_corpus_vocabulary,
    "vocabulary_feature_table": text_corpus.vocabulary_feature_table,
    "curated_tfidf": text_corpus.curated_tfidf,
    "search_documents": similarity.search_documents,
    "cluster_documents": similarity.cluster_documents,
    "classify_documents": similarity.classify_documents,
    "dense_features": similarity.dense_features,
    "tfidf_cleaned": text_corpus.tfidf_cleaned,
    "apply_idf": text_corpus.apply_idf_job,
    "fit_idf": text_corpus.fit_idf_job,
    "fit_vocabulary": text_corpus.fit_vocabulary_job,
    "corpus_stats": text_corpus.corpus_stats,
    "month_volume": text_corpus.month_volume,
    "rising_terms": text_corpus.rising_terms,
    "ingest_audit": audit.ingest_audit,
    "untar_archives": ingest.untar_archives,
    "pdf_to_text_files": ingest.pdf_to_text_files,
    "archives_to_features": ingest.archives_to_features,
    "extraction_errors": ingest.extraction_errors,
    "archive_inventory": ingest.archive_inventory_job,
    "shard_copy": listing.shard_copy,
    "event_driven_ingest": events.event_driven_ingest,
    "event_reconciliation": events.event_reconciliation,
    "stream_ingest": streams.stream_ingest,
    "stream_doc_freq": streams.stream_doc_freq,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paperlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data-dir", required=True, help="folder of landed Parquet tables")
    run.add_argument("--out", required=True, help="where to write the result rows (Parquet)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    folder = sub.add_parser("featurize", help="featurize a folder of text files")
    folder.add_argument("folder", help="folder with one level of folders of *.txt files")
    folder.add_argument("--out", required=True, help="where to write the feature table (Parquet)")
    folder.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:30s} {doc}")
        return 0
    if args.command == "featurize":
        text_corpus.featurize_text_folder(build_session("paperlake-featurize", args.master), args.folder, args.out)
        return 0
    spark = build_session(f"paperlake-{args.job}", args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
