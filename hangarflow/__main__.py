from hangarflow.cli import main

main()
