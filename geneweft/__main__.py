from geneweft.cli import main

main()
