from jobsieve.cli import main

main()
