from quintrel.cli import main

main()
