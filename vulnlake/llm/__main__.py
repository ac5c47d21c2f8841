"""Run a corpus job from the command line: `python -m vulnlake.llm JOB --data FOLDER [--output FOLDER] [options]`."""

import sys

from vulnlake import cli
from vulnlake.llm import jobs

if __name__ == "__main__":
    own = {
        name: job
        for name, job in cli.get_module_jobs(jobs).items()
        if job.__module__ == jobs.__name__
    }
    sys.exit(cli.main(available=own))
