from tillroll.cli import main
from tillroll.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
