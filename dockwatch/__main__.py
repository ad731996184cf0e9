from dockwatch.cli import main

main()
