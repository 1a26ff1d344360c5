"""``python -m affinity.llm JOB DATA_DIR [options]``"""

import sys

from affinity.cli import main
from affinity.jobs import discover_jobs
from affinity.llm import jobs

if __name__ == "__main__":
    sys.exit(main(topics={"Training data": discover_jobs(jobs)}))
