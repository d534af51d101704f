from paywheel.cli import main

main()
