from eventsluice.cli import main

main()
