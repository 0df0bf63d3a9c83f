from tidelog.cli import main
from tidelog.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="tidelog.llm")
