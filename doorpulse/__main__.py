from doorpulse.cli import main

main()
