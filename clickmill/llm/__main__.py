from clickmill.cli import main
from clickmill.llm import jobs

main(offered=jobs.ALL_JOBS, program="clickmill.llm")
