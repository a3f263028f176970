"""Run a corpus job from the command line: ``python -m edgewarden.llm <job> <data_dir>``."""

from edgewarden.cli import main
from edgewarden.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_verdicts,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.repeated_substrings,
    jobs.benchmark_contamination,
    jobs.bpe_round_trip,
    jobs.packed_token_files,
    jobs.shuffled_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
