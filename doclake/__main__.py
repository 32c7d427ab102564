from doclake.cli import main

main()
